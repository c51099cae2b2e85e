WITH sales AS {{valid_messages}}
FROM {{stored_amounts}}
