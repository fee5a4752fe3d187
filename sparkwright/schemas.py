"""Column layouts shared by the jobs.

These lists fix names and positions that the source data and the target tables
agree on; they are data, not logic.
"""

from __future__ import annotations

# Store extract layout: the 21 positional CSV cells, renamed in this order.
STAGING_COLUMNS = [
    "RowID", "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "CustomerName",
    "Segment", "Country", "City", "State", "PostalCode", "Region", "ProductID", "Category",
    "SubCategory", "ProductName", "Sales", "Quantity", "Discount", "Profit",
]
POSITIONAL_COLUMNS = [f"_c{i}" for i in range(len(STAGING_COLUMNS))]
HEADER_ROW_ID = "Row ID"

# Dimension projections of staging: (target column, staging column), in target order.
DIM_CUSTOMERS = [
    ("customerKey", "CustomerID"), ("customerName", "CustomerName"), ("customerType", "Segment"),
    ("country", "Country"), ("city", "City"), ("state", "State"), ("zipCode", "PostalCode"),
    ("region", "Region"), ("orderID", "OrderID"),
]
DIM_PRODUCTS = [
    ("productKey", "ProductID"), ("productCategory", "Category"),
    ("productSubCategory", "SubCategory"), ("productName", "ProductName"), ("price", "Sales"),
    ("quantity", "Quantity"), ("discount", "Discount"),
]
DIM_ORDERS = [
    ("orderKey", "OrderID"), ("orderDate", "OrderDate"), ("shipDate", "ShipDate"),
    ("shipMode", "ShipMode"), ("profit", "Profit"), ("productID", "ProductID"),
]
DIMENSIONS = {"dim_customers": DIM_CUSTOMERS, "dim_products": DIM_PRODUCTS, "dim_orders": DIM_ORDERS}

# Wide sales fact: (fact column, dimension alias, dimension column), in fact order.
FACT_COLUMNS = [
    ("customerID", "c", "customerKey"), ("customerName", "c", "customerName"),
    ("customerType", "c", "customerType"), ("country", "c", "country"), ("city", "c", "city"),
    ("state", "c", "state"), ("zipCode", "c", "zipCode"), ("region", "c", "region"),
    ("orderID", "o", "orderKey"), ("orderDate", "o", "orderDate"), ("shipDate", "o", "shipDate"),
    ("shipMode", "o", "shipMode"), ("productID", "p", "productKey"),
    ("category", "p", "productCategory"), ("subCategory", "p", "productSubCategory"),
    ("productName", "p", "productName"), ("price", "p", "price"), ("quantity", "p", "quantity"),
    ("discount", "p", "discount"), ("profit", "o", "profit"),
]

# Title listing: the 19 CSV cells in file order.
TITLE_COLUMNS = [
    "imdb_id", "title", "popular_rank", "certificate", "startYear", "endYear", "episodes",
    "runtime", "type", "origin_country", "language", "plot", "summary", "rating", "numVotes",
    "genres", "isAdult", "cast", "image_url",
]
# Columns the title load does not use.
TITLE_DROPPED = ["certificate", "endYear", "runtime", "plot", "summary", "cast", "image_url"]
# Typed target table, in load order: (column, type); text columns are VARCHAR(255).
TITLE_TARGET = [
    ("imdb_id", "string"), ("title", "string"), ("popular_rank", "int"), ("startYear", "int"),
    ("episodes", "int"), ("type", "string"), ("origin_country", "string"),
    ("language", "string"), ("rating", "int"), ("numVotes", "int"), ("genres", "string"),
    ("isAdult", "int"),
]
TITLE_KEPT = [name for name, _ in TITLE_TARGET]
TITLE_TEXT_LIMIT = 255

# Cells a typed CSV read treats as missing (whole cell, case-sensitive).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Catalogue tables and their columns.
PRODUCT_COLUMNS = ["id", "product_name", "quantity_per_unit", "discontinued"]
ORDER_LINE_COLUMNS = ["id", "order_id", "product_id", "unit_price", "quantity", "discount"]
