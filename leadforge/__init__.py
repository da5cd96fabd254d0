"""leadforge: a PySpark engine for enriching tables of company web domains.

Every stage is a plain ``DataFrame -> DataFrame`` function: select the leads that
still need classifying, resolve each domain's site probe from a crawl, extract
the visible text, resolve and parse language-model replies, apply the rule-based
fallbacks and merge the answers back into the lead table, as a batch job or as a
resumable stream.
"""

from leadforge.config import BULK, EVIDENCE, PROFILES, STANDARD, Profile

__all__ = ["BULK", "EVIDENCE", "PROFILES", "STANDARD", "Profile"]
