"""The history of sites against a plain walk over each domain's crawls, with late files and a restart."""

import os
from itertools import groupby

from pyspark.sql import functions as F

from leadforge.operators.probes import crawl_summaries, extract_text
from leadforge.streaming.site_history import open_history, stream_site_history
from tests.compare import rows


def plain_history(attempts):
    texts = {r.attempt_id: r.site_text for r in extract_text(attempts).collect()}
    crawls = sorted(crawl_summaries(attempts).collect(), key=lambda r: (r.domain, r.started_at, r.crawl_id))
    out = []
    for domain, own in groupby(crawls, key=lambda r: r.domain):
        versions = []
        for c in own:
            text = texts.get(c.decided_attempt_id, "") if c.website_status == "reachable" else ""
            state = (c.website_status, c.website_reason, text)
            if versions and versions[-1][0] == state:
                versions[-1][1] += 1
            else:
                versions.append([state, 1, c.started_at])
        ends = [v[2] for v in versions[1:]] + [None]
        out += [(domain, k, *v[0], v[1], v[2], end) for k, (v, end) in enumerate(zip(versions, ends, strict=True), 1)]
    return rows(out)


def test_history_is_that_of_all_attempts_however_they_arrive(spark, staged, odd, scratch):
    src, release = staged
    out = os.path.join(scratch, "history")
    stream_site_history(spark, src, out, max_files=1)
    release()
    found = stream_site_history(spark, src, out, max_files=1)
    attempts = spark.read.parquet(os.path.join(odd, "fetch_attempts.parquet"))
    wanted = plain_history(attempts)
    assert rows(map(tuple, found.collect())) == wanted
    assert max(r[5] for r in wanted) > 1 and max(r[1] for r in wanted) > 1

    domain = wanted[0][0]
    some = open_history(spark, src, out).lookup(spark.createDataFrame([(domain,)], "domain string"))
    assert some.count() == sum(r[0] == domain for r in wanted)
    assert len({os.path.dirname(f) for f in some.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}) == 1
