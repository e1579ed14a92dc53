"""Secret scans with corpus-wide ownership frequency.

Candidates are found by pattern in every text. Each candidate's value is hashed and
counted over the corpus: in how many documents and at how many owners (sources) it
stands. A value that several owners share is a copied example; one that stays with a
single owner in few documents looks live. Pattern matches with a stated form are always
reported; tokens known only by a vendor's prefix are reported unless they are copied
examples.

Null and empty texts have no candidates. Rows are reported one by one, so a repeated
row repeats its findings. A missing source counts as an owner of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.common import checked_broadcast, table
from pricewatch.session import shared_dir

#: Kind, pattern, group that holds the value, its least length, and a cheap test that some match needs.
PATTERNS = (
    ("assign",
     r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6,
     r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20, "AKIA"),
    ("hex", r"([0-9a-f]{24,})", 1, 24, "[0-9a-f]{24}"),
    ("vendor", r"((?:ghp_|gho_|glpat-|xox[abp]-|sk_live_|npm_)[A-Za-z0-9_-]{16,})", 1, 20,
     "ghp_|gho_|glpat-|xox[abp]-|sk_live_|npm_"),
)
KINDS = [p[0] for p in PATTERNS]
STATED = 3
#: A value in more documents than this does not look live even with one owner.
FEW_DOCUMENTS = 20
MATCH = "struct<kind: int, gap: int, size: int, value: bigint>"


def matches(text: Column, kind: int) -> Column:
    """All matches of one pattern in order, each with its length, the length of text before it and its value's hash.

    Splitting a text at the matches gives what lies between them. A match that is too
    short to count has no hash.
    """
    _, pattern, group, least, test = PATTERNS[kind]
    regex = F.lit(pattern)
    pairs = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )
    value = lambda x: F.when(F.length(x["value"]) >= least, F.xxhash64(x["value"]))
    found = F.transform(
        F.filter(pairs, lambda x: x["size"].isNotNull()),
        lambda x: F.struct(F.lit(kind).alias("kind"), x["gap"].alias("gap"), x["size"].alias("size"), value(x).alias("value")),
    )
    return F.when(text.rlike(test), found).otherwise(F.array().cast(f"array<{MATCH}>"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``found``, its candidates by start and kind with their owners and documents.

    Where a match ends is a running sum over the matches of its text, so the work grows
    with their number and not with its square.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.concat(*(matches(text, k) for k in range(len(PATTERNS))))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), F.col("source").alias("owner"),
                       found.alias("found")).checkpoint()
    each = rows.select("_row", "doc_id", "owner", F.posexplode_outer("found").alias("place", "x"))
    each = each.select("_row", "doc_id", "owner", "place", "x.*").repartition("_row")
    upto = Window.partitionBy("_row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    each = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto).cast("int"))
    each = each.withColumn("start", F.col("end") - F.col("size"))
    by_owner = each.where("value IS NOT NULL").groupBy("value", "owner").agg(F.count_distinct("_row").alias("n"))
    shared = by_owner.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_documents"))
    shared = shared.where("n_documents > 1").checkpoint()
    known = each.join(checked_broadcast(shared), "value", "left").fillna(1, ["n_owners", "n_documents"])
    span = F.when(F.col("value").isNotNull(), F.struct("start", "kind", "end", "n_owners", "n_documents"))
    return known.groupBy("_row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("found")).drop("_row")


def _listed(found: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    text = lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])
    return F.array_join(F.transform(found, text), ",")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets, and which of them look live rather than copied."""
    rows = find_secrets(table(spark, root, "documents", "doc_id", "source", "text"))
    stated = F.filter("found", lambda x: x["kind"] < STATED)
    copied = lambda x: x["n_owners"] > 1
    told = F.filter("found", lambda x: (x["kind"] < STATED) | ~copied(x))
    live = F.filter("found", lambda x: ~copied(x) & (x["n_documents"] <= FEW_DOCUMENTS))
    count = lambda k: F.size(F.filter("found", lambda x: x["kind"] == k)).cast("long")
    return rows.select(
        "doc_id", *(count(k).alias(f"n_{KINDS[k]}") for k in range(STATED)),
        F.sha2(_listed(stated), 256).alias("base_sha256"), _listed(told).alias("spans"),
        F.size(live).cast("long").alias("n_live"), F.size(F.filter("found", copied)).cast("long").alias("n_copied"),
    )
