"""Business rules and defaults of the buyer segmentation.

Every literal that decides a result lives here so that a job reads like the
rule it applies. Values that define the segmentation's results (synonyms,
feature lists, segment names, country codes) are stated plainly in natural
order.
"""

from __future__ import annotations

import datetime as _dt

# Reference date for ages. Ages are measured in whole days to this date.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)

# Characters stripped by the white-space trim: the characters Python's
# str.strip() removes (ASCII controls 9-13 and 28-31, space, NEL, no-break
# space and the Unicode space separators). Written as a Java / RE2 regex class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain string, for Spark's character-set trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction or
# a leading point, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Raw client columns: the key, both names and the seven labels are trimmed.
CLIENT_TEXT_COLUMNS = [
    "client_id",
    "client_type",
    "first_name",
    "last_name",
    "gender",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
]

# Label columns whose blank or missing values become UNKNOWN_LABEL.
LABEL_COLUMNS = [
    "client_type",
    "gender",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
]

UNKNOWN_LABEL = "Unknown"

# Whole-value, case-sensitive synonym maps applied after trimming.
CLIENT_TYPE_SYNONYMS = {"Corporate": "Company", "corporate": "Company", "company": "Company"}
PURPOSE_SYNONYMS = {"Personal use": "Home", "Personal Use": "Home", "personal use": "Home"}
LOAN_SYNONYMS = {"Y": "Yes", "N": "No", "yes": "Yes", "no": "No", "TRUE": "Yes", "FALSE": "No"}

# Flag definitions: a buyer flag is 1 when the cleaned label equals the value.
INVESTMENT_PURPOSE = "Investment"
LOAN_YES = "Yes"
CORPORATE_TYPE = "Company"
HOME_COUNTRY = "USA"

# Unit categories counted in the property mix (exact match).
OFFICE_CATEGORY = "Office"
APARTMENT_CATEGORY = "Apartment"

# Age bounds in years.
MIN_AGE = 18.0
MAX_AGE = 100.0
DAYS_PER_YEAR = 365.25

# Percentile of the average sale price that marks a luxury buyer.
LUXURY_PERCENTILE = 0.75

# Raw columns each input must carry.
CLIENT_COLUMNS = [
    "client_id",
    "client_type",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
    "satisfaction_score",
]
LISTING_COLUMNS = [
    "listing_id",
    "client_ref",
    "sale_price",
    "floor_area_sqft",
    "unit_category",
    "transaction_date",
]

# Property features that become 0 for clients without purchases.
ZERO_FILL_COLUMNS = [
    "property_count",
    "total_investment",
    "avg_sale_price",
    "max_sale_price",
    "avg_floor_area_sqft",
    "office_units",
    "apartment_units",
    "office_ratio",
    "apartment_ratio",
]

# Model inputs: seven scaled numeric features, then seven one-hot categorical ones.
NUMERIC_FEATURES = [
    "age",
    "satisfaction_score",
    "property_count",
    "total_investment",
    "avg_sale_price",
    "avg_floor_area_sqft",
    "office_ratio",
]
CATEGORICAL_FEATURES = [
    "client_type",
    "gender",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
]

# Segment names given by the greedy naming rounds, in round order.
CORPORATE_SEGMENT = "C3 - Corporate Buyers"
LUXURY_SEGMENT = "C4 - Luxury Investors"
GLOBAL_SEGMENT = "C1 - Global Investors"
FIRST_TIME_SEGMENT = "C2 - First-Time Buyers"
# Clusters left after the rounds are named "C5 - Emerging Segment", "C6 - ...".
EMERGING_SEGMENT_FORMAT = "C{} - Emerging Segment"
FIRST_EMERGING_NUMBER = 5

# ISO 3166 alpha-3 codes of the countries shown on the buyer map.
COUNTRY_ISO3 = {
    "Australia": "AUS",
    "Belgium": "BEL",
    "Canada": "CAN",
    "Denmark": "DNK",
    "France": "FRA",
    "Germany": "DEU",
    "Mexico": "MEX",
    "Russia": "RUS",
    "UK": "GBR",
    "USA": "USA",
}

# Tokens that an uploaded CSV field equal to them turns into a missing value.
NA_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "-NaN",
    "-nan",
]

# Defaults of the segmentation run.
N_CLUSTERS = 4
K_MIN = 2
K_MAX = 8
SEED = 42
# K-Means restarts: the lowest-cost fit wins.
FINAL_RESTARTS = 30
SWEEP_RESTARTS = 20
KMEANS_MAX_ITER = 300

# Report sizes.
TOP_COUNTRIES = 8
TOP_REGIONS = 20
AGE_BINS = 20

# Bounded sizes for sampled and summarized computations.
SILHOUETTE_ANCHORS = 2000
SILHOUETTE_BLOCK_ROWS = 4096
WARD_FEATURES = 1024
APPROX_PERCENTILE_ACCURACY = 10000
