"""Queries for individual feature transforms and for each recipe's full feature stage."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, astuple, replace

from pyspark.sql import DataFrame, SparkSession

from tabforge.errors import MissingInputError
from tabforge.execution import materialize
from tabforge.frames import (
    ROW_ID,
    SOURCE,
    SPLIT,
    TABLE,
    with_columns,
    create_local_df,
    filter_by_source,
    project,
    union_tables,
)
from tabforge.functions.cells import is_finite, number
from tabforge.functions.sql import double, literal, quote
from tabforge.operators import numeric
from tabforge.operators.boxcox import fit_boxcox, fit_boxcox_by
from tabforge.operators.collinearity import variance_inflation_factors, prune_collinear
from tabforge.operators.counts import melt
from tabforge.operators.encoding import fit_encoder
from tabforge.operators.features import fit_feature_transform, filter_labelled_rows
from tabforge.operators.moments import compute_moments
from tabforge.operators.splitting import fit_split
from tabforge.plans.recipe import Recipe
from tabforge.plans.steps import assemble_raw, fit_recipe_features, write_features
from tabforge.queries import assembly, domain
from tabforge.queries.domain import (
    GENE,
    GENE_NUMERIC_COLUMNS,
    MEASUREMENTS,
    output_folder,
    read_table,
)
from tabforge.sources.storage import Folder

logger = logging.getLogger(__name__)

VIF_LIMIT = 5.0


def engineer_clinical_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the clinical recipe's scaled and split feature matrix in long format."""
    folder = output_folder(spark, out_dir, "clinical-features")
    assembled_df = (folder / "assembled").write_table(
        assembly.assemble_clinical(spark, data_dir)
    )
    return _build_long_features(assembled_df, domain.CLINICAL, folder, {})


def engineer_lagged_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the lagged recipe's encoded, scaled and split feature matrix in long format."""
    folder = output_folder(spark, out_dir, "lagged-features")
    assembled = assembly.write_lagged_table(spark, data_dir, folder)
    return _build_long_features(
        assembled.table, domain.LAGGED, folder, assembled.renamed
    )


def engineer_gene_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, union, scale and split the gene batches, and return the matrix in long format."""
    assembled_df = _assemble_gene_batches(spark, data_dir)
    return _build_long_features(
        assembled_df, GENE, output_folder(spark, out_dir, "gene-features"), {}
    )


def explain_gene_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which gene predictors pass screening and VIF pruning, and why others are dropped."""
    rules = replace(GENE.features, vif_threshold=VIF_LIMIT)
    transform = fit_feature_transform(
        _assemble_gene_batches(spark, data_dir), GENE.target, rules
    )
    rows = [
        {"column_name": name, "decision": reason}
        for name, reason in transform.dropped.items()
    ]
    for name, median in transform.medians.items():
        rows.append((name, "kept", median, *astuple(transform.scales[name])))
    schema = "column_name string, decision string, median double, mean double, deviation double"
    return create_local_df(spark, rows, schema)


def encode_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Frequency-encode hospital directory categories using counts from the 2024 release."""
    columns = ["state", "hospital_type", "hospital_ownership"]
    hospitals_df = read_table(spark, data_dir, "hospitals")
    release_df = filter_by_source(hospitals_df, "2024/hospitals.csv")
    encoder = fit_encoder(release_df, dict.fromkeys(columns, "frequency"))
    encoder.save(output_folder(spark, out_dir, "frequency-encoder"))
    count_columns = {f"{name}_count": name for name in columns}
    return project(encoder.apply(hospitals_df), [ROW_ID], **count_columns)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the hospital directory's yes/no columns in sort order within each release."""
    columns = ["emergency_services", "meets_ehr_criteria", "birthing_friendly"]
    hospitals_df = read_table(spark, data_dir, "hospitals")
    encoded_df = fit_encoder(
        hospitals_df, dict.fromkeys(columns, "label"), [SOURCE]
    ).apply(hospitals_df)
    return project(
        encoded_df, [ROW_ID, SOURCE], **{f"{name}_code": name for name in columns}
    )


def near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's mode and near-zero variance check result per gene batch."""
    counts_df = numeric.count_numeric_values(
        _read_genes(spark, data_dir), MEASUREMENTS, [SOURCE]
    )
    return numeric.find_dominant_values(
        counts_df, GENE.features.nzv_threshold, [SOURCE]
    )


def fill_non_finite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute null, NaN and infinite gene readings with the column median."""
    genes_df = _read_genes(spark, data_dir).select(ROW_ID, *GENE_NUMERIC_COLUMNS)
    medians = numeric.fit_medians(genes_df, GENE_NUMERIC_COLUMNS)
    dropped_columns = [name for name in GENE_NUMERIC_COLUMNS if name not in medians]
    if dropped_columns:
        logger.warning(
            "dropped for having no finite value: %s", ", ".join(dropped_columns)
        )
    report = {"medians": medians, "dropped": dropped_columns}
    output_folder(spark, out_dir, "median-fill").write_json("report", report)
    imputed_df = numeric.fill_missing_values(genes_df, medians, count_as="n_filled")
    return with_columns(imputed_df, **dict.fromkeys(dropped_columns, double(None)))


def standard_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize the gene measurements to z-scores, leaving the target unchanged."""
    genes_df = _read_genes(spark, data_dir).select(ROW_ID, *GENE_NUMERIC_COLUMNS)
    scales = numeric.fit_scales(genes_df, MEASUREMENTS)
    scale_params = {name: asdict(scale) for name, scale in scales.items()}
    output_folder(spark, out_dir, "scaler").write_json("scales", scale_params)
    return numeric.standardize(genes_df, scales)


def boxcox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the target's Box-Cox shift and lambda for each readmission and gene source."""
    is_pneumonia = f"measure_name = {literal(domain.FACILITY_JOIN.spine.measure_value)}"
    target_exprs = {
        "readmissions": f"if({is_pneumonia}, {number(domain.CLINICAL.target)}, NULL)",
        "gene_expression": GENE.target,
    }
    label_tables = {
        name: project(read_table(spark, data_dir, name), [SOURCE], label=target_expr)
        for name, target_expr in target_exprs.items()
    }
    fits = fit_boxcox_by(union_tables(label_tables), "label", [TABLE, SOURCE])
    schema = """table_name string, source_file string, n_values bigint, shift double,
        boxcox_lambda double"""
    return create_local_df(
        spark, [(*source, *astuple(fit)) for source, fit in fits.items()], schema
    )


def boxcox_transform_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Box-Cox transformed expression levels, with the lambda and shift to invert them."""
    genes_df = _read_genes(spark, data_dir).filter(is_finite(GENE.target))
    fit = fit_boxcox(genes_df, GENE.target)
    return project(
        genes_df,
        [ROW_ID],
        transformed=fit.transform(GENE.target),
        boxcox_lambda=double(fit.power),
        shift=double(fit.shift),
    )


def vif_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each feature in the latest training set."""
    moments = compute_moments(
        domain.read_training_set(spark, data_dir), domain.FEATURES
    )
    vifs = variance_inflation_factors(moments) if moments else {}
    return create_local_df(spark, vifs.items(), "feature string, vif double")


def vif_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop collinear features one at a time until no VIF exceeds ``VIF_LIMIT``."""
    moments = compute_moments(
        domain.read_training_set(spark, data_dir), domain.FEATURES
    )
    results = prune_collinear(moments, VIF_LIMIT) if moments else []
    rows = [
        (result.name, result.drop_step is None, result.drop_step, result.vif)
        for result in results
    ]
    return create_local_df(
        spark, rows, "feature string, kept boolean, drop_round int, vif double"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled gene rows into reproducible train and test sets of exact size."""
    labelled_df = filter_labelled_rows(_read_genes(spark, data_dir), GENE.target)
    split = fit_split(labelled_df, GENE.train_test_split, GENE.random_state)
    return project(
        split.apply(labelled_df), [ROW_ID, SOURCE, SPLIT], n_test=literal(split.n_test)
    )


def _read_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gene_expression")


def _assemble_gene_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    genes_df = _read_genes(spark, data_dir)
    try:
        return materialize(assemble_raw({"gene_expression": genes_df}, GENE).table)
    except MissingInputError:
        logger.warning("there is no gene batch, so the matrix is empty")
        return genes_df.select(ROW_ID, *GENE_NUMERIC_COLUMNS)


def _build_long_features(
    assembled_df: DataFrame,
    recipe: Recipe,
    folder: Folder,
    column_renames: Mapping[str, str],
) -> DataFrame:
    features = fit_recipe_features(assembled_df, recipe)
    matrix_df, result = write_features(features, folder)
    folder.write_json("manifest", result.manifest(folder))
    columns = [*features.transform.predictors, recipe.target]
    value_exprs = {column_renames.get(name, name): quote(name) for name in columns}
    long_df = melt(matrix_df, value_exprs, [ROW_ID, SPLIT])
    return long_df.selectExpr(ROW_ID, "column_name", "value AS cell_value", SPLIT)
