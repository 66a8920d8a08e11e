"""The shop catalog: categories, products with nested pack options, search and tags.

The catalog is a fixed-size dimension (products and packs grow with the assortment, not
with order volume); its joins are small and adaptive execution broadcasts them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haat.functions.nested import conform, nest
from haat.functions.text import first_keyword
from haat.operators.rows import positions
from haat.sources.catalog import Catalog

ACTIVE_CATEGORIES = (
    "category_id bigint, category_name string, category_name_kannada string, "
    "category_sort_order int, position int"
)


def active_categories(cat: Catalog) -> DataFrame:
    """Distinct active categories in display order (sort order, then id)."""
    cats = cat.table("veg_products").where(F.col("category_is_active")).groupBy("category_id").agg(
        F.first("category_name").alias("category_name"),
        F.first("category_name_kannada").alias("category_name_kannada"),
        F.first("category_sort_order").alias("category_sort_order"),
    )
    out = positions(cats, [F.col("category_sort_order"), F.col("category_id")])
    return conform(out, ACTIVE_CATEGORIES)


PRODUCT_CATALOG = (
    "id bigint, category_id bigint, category_name string, name string, name_kannada string, "
    "unit string, in_stock boolean, available_qty decimal(10,2), "
    "options array<struct<id:bigint,label:string,quantity_kg:decimal(8,2),price:decimal(10,2)>>, "
    "position int"
)


def product_catalog(cat: Catalog, category_id: int | None = None) -> DataFrame:
    """Active products of active categories with the stock flag and their active pack
    options ordered by sort order; ``[]`` when a product has no active pack."""
    prods = cat.table("veg_products").where(F.col("is_active") & F.col("category_is_active"))
    if category_id:
        prods = prods.where(F.col("category_id") == category_id)
    packs = cat.table("pack_options").where(F.col("is_active")).groupBy(
        F.col("product_id").alias("__pid")
    ).agg(nest([F.col("sort_order"), F.col("id")],
               F.struct("id", "label", "quantity_kg", "price")).alias("options"))
    out = prods.join(packs, prods["id"] == packs["__pid"], "left").select(
        "id", "category_id", "category_name", "name", "name_kannada", "unit",
        F.coalesce(F.col("stock.is_available"), F.lit(False)).alias("in_stock"),
        F.col("stock.available_qty").alias("available_qty"),
        F.coalesce("options", F.array()).alias("options"),
        "category_sort_order", "sort_order",
    )
    out = positions(out, [F.col("category_sort_order"), F.col("category_id"), F.col("sort_order"), F.col("id")])
    return conform(out, PRODUCT_CATALOG)


SEARCH_PRODUCTS = "id bigint, name string"


def search_products(cat: Catalog, text: str = "", category_id: int | None = 0) -> DataFrame:
    """Catalog products whose lower-cased name contains the lower-cased text, or whose
    Kannada name contains it as typed; category 0 or null means every category."""
    rows = product_catalog(cat)
    if category_id:
        rows = rows.where(F.col("category_id") == category_id)
    needle = F.lit(text)
    hit = F.lower("name").contains(F.lower(needle)) | F.coalesce("name_kannada", F.lit("")).contains(needle)
    return conform(rows.where(hit), SEARCH_PRODUCTS)


# Part of the plant that a product is, by a word of its lower-cased name.
PRODUCT_TAG_KEYWORDS: list[tuple[str, str]] = [
    *((word, "leafy") for word in ("cabbage", "fenugreek", "lettuce", "spinach")),
    *((word, "herb") for word in ("coriander", "mint")),
    *((word, "root") for word in ("beetroot", "carrot", "ginger", "radish", "yam")),
    *((word, "tuber") for word in ("potato",)),
    *((word, "bulb") for word in ("garlic", "onion")),
    *((word, "gourd") for word in ("cucumber", "gourd", "pumpkin")),
    *((word, "pod") for word in ("beans", "drumstick", "okra", "peas")),
    *((word, "fruit") for word in ("banana", "brinjal", "capsicum", "chilli", "lemon", "tomato")),
]
PRODUCT_TAG_DEFAULT = "vegetable"

PRODUCT_TAGS = "id bigint, name string, keyword string, tag string"


def product_tags(cat: Catalog) -> DataFrame:
    """Tag each product by the first listed keyword found in its lower-cased name."""
    prods = cat.table("veg_products")
    keyword = first_keyword("name", [(k, k) for k, _ in PRODUCT_TAG_KEYWORDS], None)
    tag = first_keyword("name", PRODUCT_TAG_KEYWORDS, PRODUCT_TAG_DEFAULT)
    return conform(prods.select("id", "name", keyword.alias("keyword"), tag.alias("tag")), PRODUCT_TAGS)
