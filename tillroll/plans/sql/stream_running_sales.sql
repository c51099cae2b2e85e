SELECT category, seq, category_running AS running_sales FROM {{running_sales}}
