"""Default settings that all jobs share, so that separate runs stay comparable."""

# Seed for all random operations, and the fraction of training records held out for validation.
SEED = 42
VAL_FRACTION = 0.2
SPLITS = ("train", "val", "test")

# Categorical encoding: the placeholder level for nulls, the code for levels unseen in training,
# the minimum row count for a level to get its own indicator, and the maximum indicators per column.
MISSING_LEVEL = "__missing__"
UNSEEN_CODE = -1.0
MIN_LEVEL_ROWS = 10
MAX_INDICATORS = 30
BUCKET_NAME = "infrequent"

# Leakage analysis: candidate time-to-live thresholds and the size of the per-class summaries.
LEAK_THRESHOLDS = (32, 63, 128, 200, 254)
TOP_VALUES = 4
HISTOGRAM_BINS = 60

# Attack base rate in production traffic, to which calibrated scores are adjusted.
DEPLOYED_ATTACK_RATE = 0.01

# Decimal places for proportions and metrics in manifests and baseline reports.
REPORT_DECIMALS = 4
