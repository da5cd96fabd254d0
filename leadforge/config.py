"""Fixed label lists, missing-value tokens and the three enrichment profiles."""

from __future__ import annotations

from dataclasses import dataclass

# The eleven industry labels a classification may use, in the order they are offered.
CATEGORIES = (
    "Technology and Software Development",
    "Professional Services",
    "Marketing and Advertising",
    "E-commerce and Retail",
    "Financial Service",
    "Education and e-learning",
    "Real Estate and Property Management",
    "Healthcare",
    "Logistics and Transportation",
    "Manufacturing and Industrial",
    "Other",
)

# The eight company-size buckets, smallest first; their bounds overlap, so only the order counts.
SIZES = ("solo", "1 to 5", "5 to 20", "20 to 50", "50 to 100", "100 to 200", "200 to 500", "500+")

# Labels for how much a website says about the company, with what each stands for.
WEBSITE_MEANINGS = {
    "unreachable": "the site cannot be loaded",
    "no_info": "it loads, but tells nothing about a business",
    "little_info": "it tells something, but not enough to know what the company does",
    "much_info": "it describes the business clearly",
}
WEBSITE_LABELS = tuple(WEBSITE_MEANINGS)

# Confidence bands: (low, high, label), bounds inclusive.
CONFIDENCE_BANDS = (
    (90, 100, "Very confident"),
    (70, 89, "Moderate confidence"),
    (40, 69, "Low confidence"),
    (0, 39, "Very low confidence"),
)

# Text values a CSV reader treats as missing.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Category values (after stripping white space) that mark a lead as still pending.
PENDING_CATEGORIES = ("", "Unknown", "nan", "NaN")

# Company sizes that the bulk profile treats as "no answer" and replaces by the keyword rule.
UNKNOWN_SIZES = ("Unknown", "", "N/A", "nan")

# Keyword size rule: first matching rule wins; no match gives the default.
SIZE_KEYWORD_RULES = (
    ("solo", ("freelancer", "consultant", "independent")),
    ("1 to 5", ("startup", "small team", "boutique", "agency")),
)
SIZE_KEYWORD_DEFAULT = "5 to 20"

# URL prefixes tried for a domain, in order.
URL_PREFIXES = ("https://", "http://", "https://www.", "http://www.")

# The eight result columns of a lead row, in table order.
RESULT_COLUMNS = (
    "category", "company_size", "email_provider", "confidence", "other_industry_category",
    "website", "website_status", "website_reason",
)
TEXT_RESULT_COLUMNS = tuple(c for c in RESULT_COLUMNS if c != "confidence")

# The six columns a model reply fills, and their defaults for an absent key.
REPLY_FIELD_DEFAULTS = (
    ("category", "Unknown"),
    ("company_size", "Unknown"),
    ("email_provider", "Unknown"),
    ("other_industry_category", "N/A"),
    ("website", "Unknown"),
)

# Classes of model errors in the order they are tested: text that an error holds as written, or in any case.
# An error that holds none of them ends its request.
ERROR_CLASSES = (
    ("quota", ("429",), ("quota",)),
    ("disabled", ("403", "SERVICE_DISABLED"), ()),
    ("empty", ("Empty response",), ()),
)

# Keys a complete reply object carries.
REQUIRED_REPLY_KEYS = (
    "domain", "category", "other_industry_category", "company_size", "email_provider",
    "website", "confidence",
)

# Probe result for a domain that has no stored crawl.
NO_CRAWL_STATUS = "unreachable"
NO_CRAWL_REASON = "Connection Error"


@dataclass(frozen=True)
class Profile:
    """The differences between the three enrichment variants."""

    name: str
    snippet_chars: int
    invalid_json_fails: bool
    failure_size: str
    keyword_size_fallback: bool
    evidence_wording: bool

    @property
    def snippet_column(self) -> str:
        return f"snippet_{self.snippet_chars}"


STANDARD = Profile("standard", 4000, False, "Unknown", False, False)
BULK = Profile("bulk", 3000, True, "1 to 5", True, False)
EVIDENCE = Profile("evidence", 4000, False, "Unknown", False, True)
PROFILES = {p.name: p for p in (STANDARD, BULK, EVIDENCE)}
