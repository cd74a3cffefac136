"""Column names, cleaning bounds and defaults shared by all jobs."""

TARGET = "fare_amount"
PICKUP_TIME = "pickup_datetime"
CATEGORICAL = ("hour", "am_pm", "weekday")
COORDINATES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
CONTINUOUS = (*COORDINATES, "passenger_count", "distance_km")
FEATURES = (*CATEGORICAL, *CONTINUOUS)
MODEL_COLUMNS = (TARGET, *FEATURES)
# Raw trip columns recorded by the taxi meter; all features are derived from these.
TRIP_VALUES = (TARGET, PICKUP_TIME, *COORDINATES, "passenger_count")

# Cardinality of each categorical feature; values are zero-based.
CATEGORY_COUNTS = {"hour": 24, "am_pm": 2, "weekday": 7}

# Inclusive bounds for a plausible trip, in the order the validation rules are reported.
BOUNDS = {
    "pickup_latitude": (40.0, 42.0),
    "dropoff_latitude": (40.0, 42.0),
    "pickup_longitude": (-75.0, -72.0),
    "dropoff_longitude": (-75.0, -72.0),
    "passenger_count": (1, 6),
    "fare_amount": (2.5, 200.0),
}
MIN_DISTANCE_KM = 0.01
DISTANCE_LIMIT_QUANTILE = 0.99

# Feature engineering: mean Earth radius, fixed UTC-to-local offset, stddev floor for scaling, max embedding dimension.
EARTH_RADIUS_KM = 6371.0
UTC_SHIFT_HOURS = 4
MIN_STDDEV = 1e-5
MAX_EMBEDDING_WIDTH = 50

# Run defaults.
SEED = 42
TRAIN_FRACTION = 0.95
MAX_EVALS = 3
EPOCHS = 3
BATCH_SIZE = 32768
TUNING_BATCH_SIZE = 4096
BATCH_SIZE_RATIO = BATCH_SIZE // TUNING_BATCH_SIZE
TUNING_FIT_FRACTION = 0.8
MAX_TUNING_ROWS = 100_000

# One-cycle schedule: fraction of steps used for warm-up, and initial and final learning rates relative to the peak.
WARM_UP_FRACTION = 0.25
INITIAL_LR_FACTOR = 1 / 25
FINAL_LR_FACTOR = 1 / 100_000

# Memory budget: bytes per worker, fractions used for training and tuning, and bytes per prepared row.
WORKER_MEMORY = 8 * 2**30
UTILISATION = 0.1
TUNING_UTILISATION = 0.1
ROW_BYTES = 72
