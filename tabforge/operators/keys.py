"""Join key audits: which ids are valid keys, and how well side sources cover the spine table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tabforge.errors import ValidationError
from tabforge.execution import materialize
from tabforge.frames import (
    SOURCE,
    TABLE,
    Tables,
    with_columns,
    project,
    union_by_name,
    union_tables,
    summarize,
)
from tabforge.functions.cells import integer_key, is_number
from tabforge.functions.sql import literal, quote
from tabforge.operators.spreading import repartition_by_key


def profile_join_keys(
    dfs: Iterable[DataFrame], id_column: str, strict: bool = False
) -> DataFrame:
    """Return each distinct id string with its join_key, key_status and n_rows.

    key_status is 'ok', 'not_whole' (numeric but not a 64-bit integer) or 'not_number'.
    With ``strict``, a 'not_whole' id raises ValidationError, since it suggests a corrupted column.
    """
    id_expr = quote(id_column)
    ids_df = union_by_name(
        project(df, **{id_column: f"string({id_expr})"}) for df in dfs
    )
    counts_df = summarize(
        ids_df.filter(f"{id_expr} IS NOT NULL"), [id_column], n_rows="count(*)"
    )
    profile_df = with_columns(
        with_columns(counts_df, join_key=integer_key(id_expr)),
        key_status=f"""CASE WHEN join_key IS NOT NULL THEN 'ok'
            WHEN {is_number(id_expr)} THEN 'not_whole' ELSE 'not_number' END""",
    )
    if strict:
        profile_df = materialize(profile_df)
        examples = (
            profile_df.filter("key_status = 'not_whole'").orderBy(id_expr).take(5)
        )
        if examples:
            example_ids = ", ".join(repr(row[id_column]) for row in examples)
            raise ValidationError(
                f"{id_column} holds numbers that are not whole, such as {example_ids}"
            )
    return profile_df


def compute_key_coverage(
    spine_df: DataFrame,
    side_tables: Tables,
    id_column: str,
    measure_columns: Mapping[str, str],
) -> DataFrame:
    """Count each side source's distinct keys, rows dropped by assembly, and matched spine keys.

    ``measure_columns`` maps each long-format table to its measure column. Rows in those tables
    are duplicates only if they share both the join key and the measure.
    """
    join_key = integer_key(quote(id_column))
    spine_keys_df = (
        project(spine_df, join_key=join_key).filter("join_key IS NOT NULL").distinct()
    )
    spine_keys_df = materialize(with_columns(spine_keys_df, in_spine="TRUE"))

    def select_key_columns(name: str) -> DataFrame:
        measure = quote(measure_columns[name]) if name in measure_columns else "NULL"
        return project(
            side_tables[name], [SOURCE], join_key=join_key, measure=f"string({measure})"
        )

    def count_keys(df: DataFrame) -> DataFrame:
        keys = [TABLE, SOURCE, "join_key"]
        measure_counts_df = summarize(
            df, [*keys, "measure"], n="sum(n)", n_first="max(n_first)"
        )
        counts_df = summarize(
            measure_counts_df, keys, n="sum(n)", n_first="sum(n_first)"
        )
        return with_columns(counts_df, measure="string(NULL)")

    side_keys_df = with_columns(
        union_tables({name: select_key_columns(name) for name in side_tables}),
        n="1L",
        n_first="1L",
    )
    key_counts_df = count_keys(
        repartition_by_key(side_keys_df, ["join_key"], combine=count_keys)
    )
    return summarize(
        key_counts_df.join(spine_keys_df, "join_key", "left"),
        [TABLE, SOURCE],
        n_rows="sum(n)",
        n_keyless_rows="sum(if(join_key IS NULL, n, 0))",
        n_keys="count(join_key)",
        n_duplicate_rows="sum(if(join_key IS NULL, 0, n - n_first))",
        n_matched="count(in_spine)",
        n_unmatched=f"{literal(spine_keys_df.count())} - count(in_spine)",
    )
