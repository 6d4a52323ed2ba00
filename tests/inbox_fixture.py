"""Small made-up inboxes and master tables for the tests.

Every file, reseller and product below is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from stockroom.sources.inbox import Inbox

BOM = "﻿"


def make_inbox(spark, files: list[tuple[int, str, list[str], dt.datetime]]) -> Inbox:
    """files: (file_id, name, lines, landed). size_bytes is the UTF-8 size with line feeds."""
    frows, lrows = [], []
    for fid, name, lines, landed in files:
        size = sum(len(x.encode()) + 1 for x in lines)
        frows.append((fid, name, size, landed))
        for i, line in enumerate(lines, start=1):
            lrows.append((fid, i, line))
    f = spark.createDataFrame(frows, "file_id bigint, file_name string, size_bytes bigint, modified_at timestamp_ntz")
    lines = spark.createDataFrame(lrows, "file_id bigint, line_no bigint, line string")
    return Inbox(f, lines)


def make_masters(spark):
    regions = spark.createDataFrame(
        [(1, "Côte-Verte"), (2, "Île-Basse "), (3, "ile-basse"), (4, "X" * 51)],
        "region_id bigint, region_name string")
    resellers = spark.createDataFrame(
        [(1, "Alpha SARL", 1), (2, " BETA ", 2), (3, "Gamma", 3), (4, "Delta", 4), (5, "Eps", 99)],
        "reseller_id bigint, reseller_name string, region_id bigint")
    products = spark.createDataFrame(
        [(101, "Widget", 1.5), (102, "Gadget", 2.0), (103, "Bad cost", -1.0)],
        "product_id bigint, product_name string, unit_cost double")
    production = spark.createDataFrame(
        [(1, 101, 50, "2025-07-01"), (2, 102, 80, "2025-7-2"), (3, 103, 10, "2025-07-03"),
         (4, 101, 5, "2025-13-01"), (5, 999, 5, "2025-07-01"), (6, 102, 7, "2030-01-01")],
        "production_id bigint, product_id bigint, quantity bigint, production_date string")
    return {"region_master": regions, "reseller_master": resellers, "product_master": products,
            "production_runs": production}


T0 = dt.datetime(2025, 7, 14, 9, 0)

# A week of made-up reseller files with the defects the cleaning handles.
FILES = [
    (1, "a_orders.csv", [BOM + "num_cmd,date,id_revendeur,id_pdt,quantite,prix_unitaire\r",
                         "C1,2025-07-10,1,101,5,10.50\r",
                         "C1,2025-07-10,1,102,2.5,4\r"], T0),
    (2, "b_orders.CSV", ["id_pdt,qte,pu,num_commande,date_commande,id_revendeur,commentaire",
                         '101,3,2.25,C2,2025-7-11,0002,"quoted, with ""quotes"""',
                         "",
                         "102,-1,2,C3,2025-07-11,2,",
                         "102,deux,2,C4,2025-07-11,2,",
                         "101,1,NA,C5,2025-07-11,2,"], T0),
    (3, "c_dup.csv", ["num_cmd,date,id_revendeur,id_pdt,quantite,prix_unitaire",
                      "C1,2025-07-10,1,101,5,10.50",
                      "C6,2025-07-12,5,101,1,1",
                      "C7,2025-07-12,1,999,1,1",
                      "C8,2099-01-01,1,101,1,1",
                      "C9-" + "x" * 30 + ",2025-07-12,1,101,1,1"], T0),
    (4, "d_semicolon.csv", ["num_cmd;date;id_revendeur;id_pdt;quantite;prix_unitaire",
                            "C10;2025-07-12;1;101;1;1"], T0),
    (5, "e_wide.csv", ["num_cmd,date,id_revendeur,id_pdt,quantite,prix_unitaire",
                       "C11,2025-07-12,1,101,1,12,5"], T0),
    (6, "f_empty.csv", [], T0),
    (7, "g_header_only.csv", ["num_cmd,date,id_revendeur,id_pdt,quantite,prix_unitaire"], T0),
    (8, "h_doubled.csv", ["num_cmd,date,id_revendeur,id_pdt,quantite,prix,unit_price",
                          "C12,2025-07-12,1,101,1,1,1"], T0),
    (9, "notes.txt", ["hello"], T0),
    (10, "_hidden.csv", ["order_number,order_date,reseller_id,region_id,product_id,qty,unit_price",
                         "C13,2025-07-13,2,2,101,4,3.3333",
                         "C13,2025-07-14,3,3,102,1,1"], T0),
]
