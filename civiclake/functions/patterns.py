"""Value sets and regular expressions shared by the cleaning jobs.

Patterns use Java regex syntax (Spark's ``rlike`` / ``regexp_extract``).
``rlike`` searches anywhere in the text, so start anchors are explicit.
"""

# Cell texts that the portal exports use for a missing value.  A cell is null
# when it is exactly one of these (case and spaces count); the empty text is
# included.  These are the default missing-value markers of common CSV readers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Paris postal codes 75001-75020 at the start of the text (75116 fails).
POSTAL_PARIS = r"^750(0[1-9]|1[0-9]|20)"
# First run of five digits anywhere in the text.
FIVE_DIGITS = r"\d{5}"
# First run of one or two digits.
ONE_OR_TWO_DIGITS = r"\d{1,2}"
# INSEE municipality code of a Paris district, anywhere in the text.
INSEE_ANY = r"751(\d{2})"
# The whole text is a Paris district INSEE code.
INSEE_EXACT = r"^751(\d{2})$"
# The whole text, spaces around allowed, is a 750xx postal code.
POSTAL_EXACT = r"(?U)^\s*750([0-9]{2})\s*$"
# ``lat, lon`` point text: two runs of digits, dots and minus signs.
POINT_TEXT = r"^\s*([-0-9.]+)\s*,\s*([-0-9.]+)\s*$"
# First ``[x, y]`` pair in free text.
BRACKET_PAIR = r"\[([-0-9.]+)\s*,\s*([-0-9.]+)\]"
# Plain decimal or exponent number with optional sign, spaces around allowed.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Optional sign and digits, nothing else.
INTEGER_TEXT = r"^[+-]?\d+$"

# Kinds of transaction that count as a sale.
SALE_NATURES = ("Vente", "Vente en l'état futur d'achèvement")
# Kinds of premises that count as housing.
HOUSING_PREMISES = ("Appartement", "Maison")

# Inclusive outlier bounds of the enriched sales.
PRICE_M2_BOUNDS = (500.0, 30000.0)
SURFACE_BOUNDS = (8.0, 1000.0)

# Room classes: right-closed intervals (lo, hi] and their labels.
ROOM_CLASSES = (
    (-1.0, 1.0, "T1"),
    (1.0, 2.0, "T2"),
    (2.0, 3.0, "T3"),
    (3.0, 4.0, "T4"),
    (4.0, 100.0, "T5+"),
)

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8
