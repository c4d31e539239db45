"""Key column names shared across the library."""

CUSTOMER_COL = "customer_id"
ARTICLE_COL = "article_id"
DATE_COL = "t_dat"
CATEGORY_COL = "product_type_no"
PAIR_KEY = [CUSTOMER_COL, ARTICLE_COL]
