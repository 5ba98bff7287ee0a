"""Incremental maintenance of the bronze page index.

Each operator combines stored state with a new delivery through aggregates that are
commutative and idempotent where the semantics allow, so a delivery applied twice, or state
rebuilt in another order, gives the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


INDEX_COLUMNS = ["source_id", "page", "run_id", "started_at", "per_page", "n_records"]


def plan_page_load(outcomes: DataFrame, kept: DataFrame, index: DataFrame | None = None
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply fetch runs to a bronze page index in (started_at, run_id) order per source.

    Returns (new index, pages to write, rejected runs). A failed run changes nothing. A source's
    page size is fixed by the stored index or, for a new source, by its first run that kept a
    page; a later run with another page size is rejected. An applied run replaces exactly the
    pages it kept, so pages beyond a shorter run's end survive; a page keeps its owner when the
    stored owner is newer, which makes re-applying a run a no-op.
    """
    order = F.struct("started_at", "run_id")
    ok = outcomes.filter(F.col("outcome") != "failed")
    first_size = (ok.filter(F.col("pages_kept") > 0).groupBy("source_id")
                  .agg(F.min(F.struct("started_at", "run_id", "per_page")).alias("_f"))
                  .select("source_id", F.col("_f.per_page").alias("fixed_per_page"),
                          F.struct(F.col("_f.started_at").alias("started_at"),
                                   F.col("_f.run_id").alias("run_id")).alias("_fixed_at")))
    if index is not None:
        stored_size = index.groupBy("source_id").agg(F.first("per_page").alias("stored_per_page"))
        first_size = (first_size.join(stored_size, "source_id", "full_outer")
                      .select("source_id", F.coalesce("stored_per_page", "fixed_per_page").alias("fixed_per_page"),
                              F.when(F.col("stored_per_page").isNull(), F.col("_fixed_at")).alias("_fixed_at")))
    judged = ok.join(first_size, "source_id", "left")
    after_fix = F.col("_fixed_at").isNull() | (order >= F.col("_fixed_at"))
    rejected = (judged.filter(after_fix & (F.col("per_page") != F.col("fixed_per_page")))
                .select("run_id", "source_id", "per_page", "fixed_per_page",
                        F.lit("page_size_changed").alias("reason"))
                .unionByName(outcomes.filter(F.col("outcome") == "failed").select(
                    "run_id", "source_id", "per_page", F.lit(None).cast("int").alias("fixed_per_page"),
                    F.lit("failed").alias("reason"))))
    applied = judged.filter(F.col("per_page") == F.col("fixed_per_page")).select("run_id")
    candidates = (kept.join(applied, "run_id")
                  .select("source_id", "page", "run_id", "started_at", "per_page",
                          F.col("n_elements").alias("n_records"), F.lit(False).alias("_stored")))
    if index is not None:
        candidates = candidates.unionByName(index.select(*INDEX_COLUMNS, F.lit(True).alias("_stored")))
    # On a tie (the same run offered again) the stored page wins, so nothing is rewritten.
    pick = F.max(F.struct("started_at", "run_id", "_stored", "per_page", "n_records")).alias("_w")
    owners = candidates.groupBy("source_id", "page").agg(pick).select(
        "source_id", "page", *[F.col(f"_w.{c}").alias(c) for c in ("run_id", "started_at", "per_page", "n_records",
                                                                     "_stored")])
    new_index = owners.select(*INDEX_COLUMNS)
    to_write = owners.filter(~F.col("_stored")).select("source_id", "page", "run_id")
    return new_index, to_write, rejected
