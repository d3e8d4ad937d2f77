"""Column names shared across modules."""

ROW_ID = "row_id"
LINE_ID = "line_id"

USER = "id_for_vendor"
SESSION = "app_session_id"
EVENT_TIME = "device_timestamp"
INSTALL_TIME = "install_date"
SUBSCRIPTION_TIME = "subscription_date"
RECEIVED_TIME = "received_at"
LABEL = "subscriber"
SCORE = "score"
SPLIT = "split"

STORE = "store_id"
CATEGORY = "sku_category"
DATE = "sale_date"
SALES = "sales"
PROMOTION = "onpromotion"
