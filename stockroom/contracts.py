"""Table contracts, header aliases and the vocabularies of the warehouse."""

from __future__ import annotations

from dataclasses import dataclass, field

from stockroom.functions.text import fold_header_py

# Order-line columns of the reseller feed, in their display order.
FEED_TARGETS = [
    "order_number", "order_date", "reseller_id", "region_id",
    "product_id", "quantity", "unit_price",
]
# Feed columns every accepted file must carry; region_id is optional.
FEED_REQUIRED = ["order_number", "order_date", "reseller_id", "product_id", "quantity", "unit_price"]
FEED_DATES = ["order_date"]
FEED_NUMERICS = ["quantity", "unit_price"]
FEED_IDS = ["reseller_id", "product_id"]

# Header aliases of each feed column, written as folded header cells
# (ASCII, lower-case, '_' for spaces).
HEADER_ALIASES = {
    "order_number": ["num_cmd", "numero_commande", "num_commande", "numero_de_commande",
                     "ndeg_commande", "commande_numero", "commande_num", "order_number", "cmd"],
    "order_date": ["date", "commande_date", "date_commande", "date_de_commande", "order_date"],
    "reseller_id": ["id_revendeur", "revendeur_id", "revendeur", "reseller_id"],
    "region_id": ["id_region", "region_id", "region", "zone"],
    "product_id": ["id_pdt", "product_id", "id_produit", "produit_id", "produit", "article_id", "article"],
    "quantity": ["quantite", "quantity", "qte", "qty"],
    "unit_price": ["prix_unitaire", "unit_price", "prix", "pu", "unit_cost"],
}


def alias_pairs() -> list[tuple[str, str]]:
    """(folded alias, target) pairs; aliases are folded like header cells."""
    return [(fold_header_py(a), t) for t, aliases in HEADER_ALIASES.items() for a in aliases]


# Longest order number and name the warehouse columns hold.
ORDER_NUMBER_MAX = 30
NAME_MAX = 50
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class MasterContract:
    """Contract of one master-data table, in warehouse names."""

    source: str              # source table name
    table: str               # warehouse table name
    key: str                 # primary key column
    columns: tuple[str, ...]  # required columns
    names: tuple[str, ...] = ()
    numerics: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None  # (column, parent warehouse table)
    int_columns: tuple[str, ...] = field(default=())


REGIONS = MasterContract(
    "region_master", "regions", "region_id", ("region_id", "region_name"), names=("region_name",))
RESELLERS = MasterContract(
    "reseller_master", "resellers", "reseller_id", ("reseller_id", "reseller_name", "region_id"),
    names=("reseller_name",), parent=("region_id", "regions"))
PRODUCTS = MasterContract(
    "product_master", "products", "product_id", ("product_id", "product_name", "unit_cost"),
    names=("product_name",), numerics=("unit_cost",))
PRODUCTION = MasterContract(
    "production_runs", "production", "production_id",
    ("production_id", "product_id", "quantity", "production_date"),
    numerics=("quantity",), dates=("production_date",), parent=("product_id", "products"),
    int_columns=("quantity",))

# Master tables, parents first: the order in which they are judged and loaded.
MASTER_CONTRACTS = [REGIONS, RESELLERS, PRODUCTS, PRODUCTION]
MASTER_BY_SOURCE = {c.source: c for c in MASTER_CONTRACTS}
MASTER_BY_TABLE = {c.table: c for c in MASTER_CONTRACTS}

# Warehouse tables in load order.
WAREHOUSE_TABLES = ["regions", "resellers", "products", "production", "order_headers", "order_lines"]

# Reject reasons, in the order the cleaning stages apply them.
FORBIDDEN_VALUE = "forbidden_value"
DUPLICATE_KEY = "duplicate_key"
ALREADY_LOADED = "already_loaded"
DUPLICATE_ROW = "duplicate_row"
ORPHAN_KEY = "orphan_key"
CONSTRAINT_VIOLATION = "constraint_violation"
BAD_FORMAT = "bad_format"

# Whole-file outcomes of the inbox scan.
FILE_READ = "file_read"
FILE_UNREADABLE = "file_unreadable"
MISSING_COLUMNS = "missing_columns"
DOUBLED_COLUMNS = "doubled_columns"

# What became of rows and files that were looked at again.
LOADED = "loaded"
FILE_REPLACED = "file_replaced"

# Run milestones and alerts.
SOURCE_READ = "source_read"
SOURCE_UNAVAILABLE = "source_unavailable"
SOURCE_FAILED = "source_failed"
NO_INPUT = "no_input"
TABLE_RENAMED = "table_renamed"
COLUMNS_RENAMED = "columns_renamed"
NEGATIVE_STOCK = "negative_stock"
STAGE_DONE = "stage_done"
STAGE_FAILED = "stage_failed"

# Names of the published report views.
VIEW_NAMES = ["stock", "orders_by_region", "revenue_by_region"]
