"""Default thresholds and sizes. Every operator takes them as parameters."""

SEED = 42

# Profiling and cleaning
HIGH_MISSING_SHARE = 0.1
SPARSE_COLUMN_SHARE = 0.5
IQR_MULTIPLIER = 1.5

# Dependence analysis and features
HIGH_CORRELATION = 0.9
MODERATE_CORRELATION = 0.5
SIGNIFICANT_CORRELATION = 0.3
COLLINEAR_CORRELATION = 0.8
HIGH_COVARIANCE = 0.95
LOW_VARIANCE = 0.01
MAX_ONE_HOT_LEVELS = 10

# Reduction
PCA_VARIANCE_PCTS = (95, 90, 85)
HYBRID_VARIANCE_PCT = 90
HYBRID_COMPONENTS = 5
TSNE_CONFIGS = ((2, 30), (2, 50), (3, 30))
SELECTED_FEATURES = 10
FOREST_TREES = 100
LASSO_ALPHAS = (0.001, 0.01, 0.1, 1.0)
LASSO_FOLDS = 5
MIN_CONSENSUS_VOTES = 3
CLUSTER_COUNTS = (5, 10, 15, 20)
KMEANS_STARTS = 10
SAMPLE_PCTS = (50, 70)
STRATA = 5
BIN_COUNTS = (5, 10, 15)
CONTINUOUS_CARDINALITY_THRESHOLD = 20
