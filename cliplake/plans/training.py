"""Training jobs. Each fits a model, saves it, evaluates the reloaded copy, and only then publishes its manifest.

Classifiers are fitted on at most ``max_rows`` labeled training rows. Evaluation and scoring are not capped, and a
manifest's ``training_data_size`` counts all of the job's input rows.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, col, count_if

from cliplake.models.category import CategoryModel
from cliplake.models.clusters import ClusterModel
from cliplake.models.descent import Descent
from cliplake.models.evaluation import (
    build_classification_report,
    extract_manifest_metrics,
)
from cliplake.models.forecaster import LAST_VALUE, LINEAR, RECURRENT, Forecaster
from cliplake.models.inputs import (
    MAX_TRAINING_ROWS,
    NUMERIC_FEATURES,
    feature_names,
    model_inputs,
    spread_for_models,
    tasks_for,
)
from cliplake.models.shelf import ModelShelf
from cliplake.models.split import stratified_split
from cliplake.models.tier import TIERS, TierModel
from cliplake.models.viral import ViralModel
from cliplake.operators import series
from cliplake.plans import exports, registry, views
from cliplake.plans.warehouse import DEFAULT_VERSION
from cliplake.session import materialize, run_concurrently, create_scratch_folder
from cliplake.sources.store import TableStore
from cliplake.sources.tables import Tables, create_local_table

log = logging.getLogger(__name__)

_TRAIN = "split = 'train'"
_TEST = "split = 'test'"


def materialize_training_inputs(
    tables: Tables, as_of: datetime, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Materialize the model inputs for all live videos, since training reads them many times."""
    return materialize(
        model_inputs(views.feature_view(tables, as_of), features), "model-inputs"
    )


def _assign_train_test_split(df: DataFrame, label_col: str) -> DataFrame:
    """Add a stratified split, materialized in files small enough for the expensive scoring step to use every core."""
    return materialize(
        spread_for_models(stratified_split(df, label_col), df.count()), "split"
    )


def train_viral(
    inputs: DataFrame,
    shelf: ModelShelf,
    version: str = DEFAULT_VERSION,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the virality classifier on 80% of each class, and return every video's split and scores."""
    split_df = _assign_train_test_split(inputs, "label_is_viral")
    model = shelf.save(
        ViralModel.fit(split_df.filter(_TRAIN), feature_names(inputs), max_rows)
    )
    columns = (
        "video_id",
        "label_is_viral",
        "split",
        "viral_prediction",
        "viral_probability",
    )
    scored = materialize(model.score(split_df).select(*columns), "viral-scores")
    report = build_classification_report(
        scored.filter(_TEST), "label_is_viral", "viral_prediction"
    ).collect()
    shelf.publish(
        model,
        version,
        extract_manifest_metrics(report, of_class="1"),
        training_data_size=split_df.count(),
    )
    return scored


def train_tier(
    inputs: DataFrame,
    shelf: ModelShelf,
    version: str = DEFAULT_VERSION,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the engagement-tier classifier on 80% of each class, and return every video's split and scores."""
    split_df = _assign_train_test_split(inputs, "label_engagement_tier")
    model = shelf.save(
        TierModel.fit(split_df.filter(_TRAIN), feature_names(inputs), max_rows)
    )
    columns = (
        "video_id",
        "label_engagement_tier",
        "split",
        "engagement_tier",
        "engagement_confidence",
    )
    scored = materialize(
        model.score(split_df).select(*columns, *(f"p_{tier}" for tier in TIERS)),
        "tier-scores",
    )
    report = build_classification_report(
        scored.filter(_TEST), "label_engagement_tier", "engagement_tier"
    ).collect()
    shelf.publish(
        model,
        version,
        extract_manifest_metrics(report),
        training_data_size=split_df.count(),
    )
    return scored


def train_clusters(
    inputs: DataFrame, shelf: ModelShelf, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Fit the content clusters on all videos, and return every video's cluster and goodness-of-fit metrics."""
    model = shelf.save(ClusterModel.fit(inputs, feature_names(inputs)))
    columns = (
        "video_id",
        "cluster_id",
        "cluster_label",
        "distance",
        "baseline_distance",
        "silhouette",
    )
    repartitioned = spread_for_models(inputs, model.settings["training_data_size"])
    assigned = materialize(model.assign(repartitioned).select(*columns), "clusters")
    shelf.publish(
        model,
        version,
        assigned.agg(avg("silhouette").alias("silhouette_score")).first().asDict(),
    )
    return assigned


def train_category(
    dataset: DataFrame,
    shelf: ModelShelf,
    version: str = DEFAULT_VERSION,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit both category classifiers, publish the one with the better held-out F1, and return the comparison.

    Ties go to the SVM because its inference is much cheaper. The manifest lists the selected model's per-class scores.
    """
    split_df = _assign_train_test_split(
        materialize(dataset, "category-dataset"), "core_category"
    )
    candidates = CategoryModel.fit_candidates(split_df.filter(_TRAIN), max_rows)

    def evaluate(model: CategoryModel) -> list[Row]:
        return build_classification_report(
            model.classify(split_df.filter(_TEST)), "core_category", "category"
        ).collect()

    reports = run_concurrently(
        shelf.spark, *(partial(evaluate, model) for model in candidates)
    )
    metrics = [extract_manifest_metrics(report) for report in reports]
    best_index = max(
        range(len(candidates)), key=lambda index: metrics[index]["f1_score"]
    )
    per_class = [
        row.asDict() for row in sorted(reports[best_index]) if row.scope == "class"
    ]
    log.info("category scores by class: %s", per_class)
    row_count = split_df.count()
    model_types = [model.settings["model_type"] for model in candidates]
    shelf.publish(
        shelf.save(candidates[best_index]),
        version,
        metrics[best_index],
        class_scores=per_class,
        training_data_size=row_count,
    )
    return create_local_table(
        shelf.spark,
        [
            (model_type, row_count, *metrics[index].values(), index == best_index)
            for index, model_type in enumerate(model_types)
        ],
        """model_type string, dataset_rows bigint, accuracy_score double, precision_score double, recall_score double,
        f1_score double, selected boolean""",
    )


def train_category_from_export(
    tables: Tables,
    shelf: ModelShelf,
    version: str = DEFAULT_VERSION,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Export the training set as CSV and run :func:`train_category` on the export."""
    dataset = exports.export_category_dataset(
        tables, create_scratch_folder(shelf.spark, "category-export")
    )
    return train_category(dataset, shelf, version, max_rows)


def train_forecaster(
    daily_totals: DataFrame, shelf: ModelShelf, version: str = DEFAULT_VERSION
) -> Forecaster:
    """Fit the forecaster on all history, publish it and return the reloaded copy.

    Fits a linear model unless the version's current forecaster is recurrent, e.g. after :func:`select_forecaster`.
    """
    is_recurrent = (shelf.entry(Forecaster, version) or {}).get(
        "model_type"
    ) == RECURRENT
    fit = Forecaster.fit_recurrent if is_recurrent else Forecaster.fit
    model = shelf.save(fit(series.training_windows(daily_totals)))
    shelf.publish(model, version, {})
    return model


def _split_windows_by_date(
    daily_totals: DataFrame, test_start_date: date
) -> tuple[DataFrame, Column, Column, Row]:
    """Return all windows, the train and test predicates, and the number of windows matching each.

    Train windows have all targets before ``test_start_date``; test windows have all targets on or after it.
    """
    windows = series.sliding_windows(
        materialize(series.training_series(daily_totals), "series")
    )
    is_train = col("last_target_date") < test_start_date
    is_test = col("first_target_date") >= test_start_date
    return (
        windows,
        is_train,
        is_test,
        windows.agg(count_if(is_train), count_if(is_test)).first(),
    )


def backtest_forecaster(
    daily_totals: DataFrame,
    shelf: ModelShelf,
    test_start_date: date,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Fit on targets before ``test_start_date`` and compare with the last-value baseline on targets from that date on.

    Returns one row per metric and horizon. If either split is empty, no model is fitted and the errors are null.
    """
    windows, is_train, is_test, counts = _split_windows_by_date(
        daily_totals, test_start_date
    )
    errors = dict.fromkeys(
        product(series.METRICS, range(1, series.TARGET_DAYS + 1)), (None, None)
    )
    if all(counts):
        model = shelf.save(Forecaster.fit(windows.filter(is_train)))
        errors |= {
            tuple(row[:2]): tuple(row[2:])
            for row in model.errors(windows.filter(is_test)).collect()
        }
        model_mse, baseline_mse = (
            sum(column) / len(errors) for column in zip(*errors.values(), strict=True)
        )
        shelf.publish(
            model,
            version,
            {
                "mean_squared_error": model_mse,
                "baseline_mean_squared_error": baseline_mse,
            },
        )
    return create_local_table(
        shelf.spark,
        [(*target, *counts, *error) for target, error in errors.items()],
        "metric string, horizon int, train_windows bigint, test_windows bigint, model_mse double, baseline_mse double",
    )


def select_forecaster(
    daily_totals: DataFrame,
    shelf: ModelShelf,
    test_start_date: date,
    version: str = DEFAULT_VERSION,
    optimizer: Descent = Descent(),
) -> DataFrame:
    """Fit and save the recurrent, linear and last-value forecasters, and publish the one with the lowest test MSE.

    Candidates are trained on targets before ``test_start_date`` and evaluated on targets from that date on; ties are
    broken alphabetically by model type. The manifest lists every candidate with its errors and artifact path. Returns
    one row per candidate. If either split is empty, no model is fitted or selected.
    """
    windows, is_train, is_test, counts = _split_windows_by_date(
        daily_totals, test_start_date
    )
    errors, best_type = (
        dict.fromkeys((RECURRENT, LINEAR, LAST_VALUE), (None, None)),
        None,
    )
    if all(counts):
        train_df = windows.filter(is_train)
        fitted = (
            Forecaster.fit_recurrent(train_df, optimizer),
            Forecaster.fit(train_df),
            Forecaster.last_value(),
        )
        models = {model.settings["model_type"]: shelf.save(model) for model in fitted}
        eval_df = windows.filter(is_train | is_test)
        eval_df = eval_df.repartition(
            tasks_for(shelf.spark, sum(counts)), "influencer_id", "window_no"
        )
        eval_df = eval_df.withColumns(
            {name: model.squared_error() for name, model in models.items()}
        )
        train_mse, test_mse = sorted(eval_df.groupBy(is_test).avg(*models).collect())
        errors = dict(
            zip(models, zip(train_mse[1:], test_mse[1:], strict=True), strict=True)
        )
        best_type = min(errors, key=lambda name: (errors[name][1], name))
        metrics = {
            name: dict(zip(("train_mse", "test_mse"), errors[name], strict=True))
            for name in models
        }
        candidates = [
            {
                "model_type": name,
                "artifact_path": models[name].artifact_path,
                **metrics[name],
            }
            for name in models
        ]
        shelf.publish(
            models[best_type], version, metrics[best_type], candidates=candidates
        )
    return create_local_table(
        shelf.spark,
        [(name, *counts, *error, name == best_type) for name, error in errors.items()],
        """model_type string, train_windows bigint, test_windows bigint, train_mse double, test_mse double,
        selected boolean""",
    )


def train_video_models(
    inputs: DataFrame,
    shelf: ModelShelf,
    version: str = DEFAULT_VERSION,
    max_rows: int = MAX_TRAINING_ROWS,
) -> None:
    """Train and publish the viral, tier and cluster models concurrently."""
    classifier_jobs = (
        partial(job, inputs, shelf, version, max_rows)
        for job in (train_viral, train_tier)
    )
    run_concurrently(
        shelf.spark, *classifier_jobs, partial(train_clusters, inputs, shelf, version)
    )


def retrain_from_export(
    warehouse: TableStore,
    shelf: ModelShelf,
    export_path: str,
    as_of: datetime,
    version: str = DEFAULT_VERSION,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Export the features, train the three video models on the exported files only, and register them.

    Each model's previously active version is deactivated. Returns the registry.
    """
    exported = exports.export_features(warehouse.current(), as_of, export_path)
    train_video_models(model_inputs(exported), shelf, version, max_rows)
    return registry.register_manifests(warehouse, shelf.manifests())


def train_all(
    tables: Tables,
    shelf: ModelShelf,
    as_of: datetime,
    version: str = DEFAULT_VERSION,
    features: Sequence[str] = NUMERIC_FEATURES,
    max_rows: int = MAX_TRAINING_ROWS,
) -> None:
    """Concurrently train and publish the five models used by daily scoring."""
    run_concurrently(
        shelf.spark,
        lambda: train_video_models(
            materialize_training_inputs(tables, as_of, features),
            shelf,
            version,
            max_rows,
        ),
        partial(train_category_from_export, tables, shelf, version, max_rows),
        partial(train_forecaster, views.daily_totals(tables), shelf, version),
    )
