"""Default thresholds for the analysis. The main jobs accept them as parameters."""

# Minimum paired changes required for a correlation, and for a history to count as long.
MIN_PAIRS = 12
LONG_HISTORY_MONTHS = 100

# An asset with fewer months than this has a short history.
SHORT_HISTORY_MONTHS = 50

# Correlations below this absolute value are classified as weak.
WEAK_CORRELATION_THRESHOLD = 0.2

# Outlier bounds (Tukey fences) lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5

# Rank error of approximate quartiles, as a fraction of the row count.
QUARTILE_RELATIVE_ERROR = 0.01

# Indices are rebased to BASE_LEVEL in BASE_MONTH.
BASE_MONTH = "2000-01"
BASE_LEVEL = 100.0

# A standard deviation below this is floating-point noise, so the series is treated as constant.
MIN_STDDEV = 1e-12

# Scores are rounded to this many decimals before comparison, so summation order cannot affect rankings.
TIE_DECIMALS = 9

# File names of the national house-price index, without and with seasonal adjustment.
UNADJUSTED_INDEX_FILE = "HPI_NSA.csv"
ADJUSTED_INDEX_FILE = "HPI_SA.csv"
