"""Column names and defaults shared by every stage."""

KEY = "ticker"
TIME = "date"

# Value columns of a bar, in stored order.
PRICE_VOLUME_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

# The bar panel: nine columns, unique on (ticker, date).
BAR_COLUMNS = ["ticker", "date"] + PRICE_VOLUME_COLUMNS + ["exchange"]

# The 24 indicators of the feature table, in table order.
INDICATOR_COLUMNS = [
    "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "rsi_14",
    "stoch_k", "stoch_d", "roc", "atr_14", "bollinger_h", "bollinger_l",
    "bollinger_w", "obv", "mfi", "vpt", "return_1d", "log_return",
    "volatility_5", "volatility_20", "price_range_pct", "volume_delta",
    "volume_z",
]

FEATURE_TABLE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS

TARGET = "target_log_return_1d"

LABELED_COLUMNS = FEATURE_TABLE_COLUMNS + [TARGET]

# Model inputs: the six bar values followed by the 24 indicators (30 features).
FEATURE_COLUMNS = PRICE_VOLUME_COLUMNS + INDICATOR_COLUMNS

# Stage defaults.
MIN_DATE = "1990-01-01"
EPS = 1e-8
MIN_HISTORY = 60
MIN_FEATURE_ROWS = 100
MIN_LABEL_ROWS = 120
LABEL_CLIP = 0.2
LOOKBACK = 30
TRAIN_SHARE = 0.8
VAL_SHARE = 0.1
MIN_DATASET_ROWS = 60
ZERO_IQR = 1e-6
MIN_FILE_ROWS = 100
HUBER_DELTA = 1.0
PREDICTION_CLAMP = 1.0

SPLITS = ["train", "val", "test"]
