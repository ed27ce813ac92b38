"""Test fitted models against NumPy reference implementations and check random forest invariants."""

import numpy as np
import pytest
from pyspark import SparkContext

from ladderflow.jobs.end_to_end import train_and_serve
from ladderflow.jobs.train import TrainingOutputs, select_model, train_model
from ladderflow.models.evaluation import (
    compare_linear_models,
    evaluate,
    score_holdout,
    rank_feature_importances,
)
from ladderflow.models.forest import fit_forest
from ladderflow.models.linear import LinearModel, fit_linear
from ladderflow.models.registry import ModelRegistry, NoModelError, load_model
from ladderflow.models.robust import fit_huber
from ladderflow.models.splitting import split_in_source_order
from ladderflow.plans import files_sql, live, loading, modeling, modeling_sql
from ladderflow.plans.inputs import create_empty_warehouse, load_ordered_split
from ladderflow.schema import (
    FEATURES,
    LINEAR_MODELS,
    LINES,
    NUMERIC_COLUMNS,
    OBSERVATION_SCHEMA,
    TARGET,
)
from ladderflow.session import create_small_dataframe
from ladderflow.sources.csv_files import read_csv
from ladderflow.sources.tables import get_table_path
from tests.building import (
    make_table_df,
    enumerate_file_lines,
    make_model_row,
    write_parquet,
    make_yearly_csv_lines,
)
from tests.comparing import assert_matches_sql, run_duckdb_query, collect_rows


def load_observation_matrix(data_dir, condition):
    """Return the features and target of the ordered observations that match the SQL condition."""
    sql = f"SELECT {', '.join(NUMERIC_COLUMNS)} FROM ({modeling_sql.ORDERED_TRAIN_TEST_SPLIT}) WHERE {condition}"
    return np.array(run_duckdb_query(data_dir, sql)[1])


def load_fact_matrix(data_dir):
    return np.array(
        run_duckdb_query(
            data_dir,
            f"SELECT {', '.join(FEATURES)}, actual_score FROM fact_predictions",
        )[1],
        float,
    )


def build_design_matrix(rows):
    return np.insert(rows[:, :-1], 0, 1, axis=1)


def fit_weighted_least_squares(rows, scale=1.0):
    return np.linalg.lstsq(
        (build_design_matrix(rows).T * scale).T, rows[:, -1] * scale
    )[0]


def metrics(weights, rows):
    errors = build_design_matrix(rows) @ weights - rows[:, -1]
    return (
        np.abs(errors).mean(),
        np.sqrt(np.mean(errors**2)),
        1 - np.mean(errors**2) / rows[:, -1].var(),
    )


def huber_loss(weights, rows):
    abs_residuals = np.abs(build_design_matrix(rows) @ weights - rows[:, -1])
    return np.where(
        abs_residuals <= 0.75, abs_residuals**2 / 2, 0.75 * (abs_residuals - 0.375)
    ).mean()


def compute_min_huber_loss(rows):
    weights = fit_weighted_least_squares(rows)
    for _ in range(3000):
        abs_residuals = np.abs(build_design_matrix(rows) @ weights - rows[:, -1])
        weights = fit_weighted_least_squares(
            rows, np.sqrt(0.75 / np.maximum(abs_residuals, 0.75))
        )
    return huber_loss(weights, rows)


def observations(spark, rows):
    return create_small_dataframe(
        spark,
        [(f"Land {n}", 2015, *row) for n, row in enumerate(rows.tolist())],
        OBSERVATION_SCHEMA,
    )


def make_edge_case_matrices():
    base = np.random.default_rng(4).uniform(0, 2, (60, 7))
    constant, collinear, feature_outlier, noisy_target = (base.copy() for _ in range(4))
    constant[:, 1], constant[:, 2] = 0.1, 0
    collinear[:, 3] = 2 * collinear[:, 0] - collinear[:, 1]
    feature_outlier[0, 0] = 1e7
    noisy_target[:, -1] = np.random.default_rng(5).uniform(-900, 900, 60)
    cases = dict(
        one_row=base[:1],
        few_rows=base[:4],
        constant=constant,
        collinear=collinear,
        huge=feature_outlier,
        wild=noisy_target,
    )
    return [pytest.param(rows, id=name) for name, rows in cases.items()]


@pytest.mark.parametrize("rows", make_edge_case_matrices())
def test_least_squares_is_optimal_even_if_underdetermined(spark, rows):
    weights = list(fit_linear(observations(spark, rows)).weights.values())
    assert build_design_matrix(rows) @ weights == pytest.approx(
        build_design_matrix(rows) @ fit_weighted_least_squares(rows), abs=1e-7
    )


@pytest.mark.parametrize("rows", make_edge_case_matrices())
def test_huber_fit_converges_to_minimum_loss(spark, rows):
    fit = fit_huber(observations(spark, rows), TARGET)
    assert fit.mean_loss == pytest.approx(
        huber_loss(list(fit.model.weights.values()), rows), rel=1e-9, abs=1e-12
    )
    assert fit.mean_loss == pytest.approx(
        compute_min_huber_loss(rows), rel=1e-9, abs=1e-10
    )


def make_matrix_with_outlier(value):
    rows = np.random.default_rng(4).uniform(0, 2, (1000, 7))
    rows[:, -1] += rows[:, :-1] @ [1, 0.5, 1, 1.5, 0.5, 0]
    rows[500, :-1] = value
    return rows


def test_linear_fit_is_numerically_stable_with_extreme_outlier(spark):
    rows = make_matrix_with_outlier(99_999_999)
    weights = list(
        fit_linear(observations(spark, rows).repartition(70)).weights.values()
    )
    assert build_design_matrix(rows) @ weights == pytest.approx(
        build_design_matrix(rows) @ fit_weighted_least_squares(rows), abs=1e-6
    )


@pytest.mark.parametrize("value", [1e200, 1.7e308])
def test_linear_fit_handles_values_that_overflow_when_squared(spark, value):
    rows = make_matrix_with_outlier(value)
    rows[501, :-1] = value
    weights = list(fit_linear(observations(spark, rows)).weights.values())
    assert metrics(weights, rows)[1] <= rows[:, -1].std()


def test_robust_refit_reports_minimum_huber_loss_on_facts(spark, sample_dir):
    ((count, loss, *weights, _),) = modeling.robust_refit_on_facts(
        spark, sample_dir
    ).collect()
    rows = load_fact_matrix(sample_dir)
    assert count == len(rows)
    assert [huber_loss(weights, rows), compute_min_huber_loss(rows)] == pytest.approx(
        [loss, loss], rel=1e-9
    )


def test_split_point_is_computed_in_double_precision(spark):
    split = split_in_source_order(
        make_table_df(
            spark,
            LINES,
            enumerate_file_lines({"2015.csv": make_yearly_csv_lines(1, 90)}),
        )
    )
    assert (split.train.count(), split.test.count()) == (62, 28)


def test_linear_job_saves_dataset_model_and_metrics(spark, sample_dir, tmp_path):
    outputs = TrainingOutputs.under(str(tmp_path))
    report = train_model(
        spark, get_table_path(sample_dir, LINES), outputs, "linear"
    ).first()
    train = load_observation_matrix(sample_dir, "split_name = 'train'")
    test = load_observation_matrix(sample_dir, "split_name = 'test'")
    assert (report.mae, report.rmse, report.r2) == pytest.approx(
        metrics(fit_weighted_least_squares(train), test), rel=1e-9
    )
    assert (report.model_type, report.row_count) == ("linear", len(train) + len(test))
    assert report.features == ",".join(FEATURES)
    assert list(load_model(spark, outputs.model).weights.values()) == pytest.approx(
        fit_weighted_least_squares(train), rel=1e-9
    )
    assert_matches_sql(
        read_csv(spark, outputs.dataset, OBSERVATION_SCHEMA),
        sample_dir,
        files_sql.UNIFY_YEARLY_FILES,
    )


def test_coefficients_are_listed_by_term(spark, awkward_dir):
    train = load_observation_matrix(awkward_dir, "split_name = 'train'")
    terms, term_indices, weights, train_counts = zip(
        *collect_rows(modeling.linear_model_coefficients(spark, awkward_dir))
    )
    assert (terms, term_indices, set(train_counts)) == (
        ("intercept", *FEATURES),
        tuple(range(7)),
        {len(train)},
    )
    assert weights == pytest.approx(fit_weighted_least_squares(train), rel=1e-9)


def test_streaming_fit_matches_batch_fit(spark, awkward_dir):
    _, weights, train_counts = zip(
        *collect_rows(live.stream_linear_refit(spark, awkward_dir))
    )
    assert weights == pytest.approx(
        fit_weighted_least_squares(load_fact_matrix(awkward_dir)), rel=1e-9
    )
    assert set(train_counts) == {len(load_fact_matrix(awkward_dir))}


def test_backtest_trains_on_earlier_years_only(spark, sample_dir):
    results = sorted(collect_rows(modeling.backtest_by_year(spark, sample_dir)))
    assert [year for year, *_ in results] == [2016, 2017, 2018, 2019]
    for year, *reported_stats in results:
        train = load_observation_matrix(sample_dir, f"year < {year}")
        test = load_observation_matrix(sample_dir, f"year = {year}")
        assert reported_stats == pytest.approx(
            [len(train), len(test), *metrics(fit_weighted_least_squares(train), test)],
            rel=1e-9,
        )


def test_served_predictions_match_batch_scoring(spark, awkward_dir):
    weights = fit_weighted_least_squares(
        load_observation_matrix(awkward_dir, "split_name = 'train'")
    )
    results = sorted(collect_rows(loading.train_then_serve(spark, awkward_dir)))
    assert [year for year, *_ in results] == list(range(2015, 2020))
    for year, *reported_stats in results:
        rows = load_observation_matrix(
            awkward_dir, f"year = {year} AND least({', '.join(NUMERIC_COLUMNS)}) >= 0"
        )
        actual, predicted = rows[:, -1], build_design_matrix(rows) @ weights
        means = [
            values.round(3).mean()
            for values in (actual, predicted, np.abs(actual - predicted))
        ]
        assert reported_stats == pytest.approx([len(rows), *means], rel=1e-9)


def test_stale_model_is_not_served_when_training_set_is_empty(spark, tmp_path):
    outputs = TrainingOutputs.under(str(tmp_path / "outputs"))
    ModelRegistry(spark, outputs.model).save(
        LinearModel(5.0, dict.fromkeys(FEATURES, 0.0)), train_rows=9
    )
    single_test_row_path = write_parquet(
        tmp_path / "lines.parquet",
        LINES,
        enumerate_file_lines({"2015.csv": make_yearly_csv_lines(1, 1)}),
    )
    assert train_and_serve(
        single_test_row_path, outputs, create_empty_warehouse(spark)
    ).isEmpty()


def test_compare_linear_models_handles_many_models(spark):
    rows = np.random.default_rng(4).uniform(0, 2, (9, 7))
    weights = np.random.default_rng(6).normal(size=(35, 7))
    models_df = make_table_df(
        spark,
        LINEAR_MODELS,
        [make_model_row(n, LinearModel.from_weights(w)) for n, w in enumerate(weights)],
    )
    results = (
        compare_linear_models(observations(spark, rows), models_df)
        .orderBy("model_id")
        .collect()
    )
    expected_rmses = [metrics(w, rows)[1] for w in weights]
    assert [row.rmse for row in results] == pytest.approx(expected_rmses)
    assert [row.model_id for row in results if row.is_best] == [
        np.argmin(expected_rmses)
    ]


def test_saved_forest_holdout_rmse_is_comparable_to_linear_baseline(
    spark, sample_dir, tmp_path
):
    outputs = TrainingOutputs.under(str(tmp_path))
    report = train_model(spark, get_table_path(sample_dir, LINES), outputs).first()
    train = load_observation_matrix(sample_dir, "split_name = 'train'")
    test = load_observation_matrix(sample_dir, "split_name = 'test'")
    assert (
        0
        < report.mae
        <= report.rmse
        <= 1.1 * metrics(fit_weighted_least_squares(train), test)[1]
    )
    assert report.r2 == pytest.approx(1 - report.rmse**2 / test[:, -1].var())

    scores_df = score_holdout(
        load_model(spark, outputs.model), load_ordered_split(spark, sample_dir).test
    )
    predicted, errors = np.array(
        collect_rows(scores_df, "predicted_score", "prediction_error")
    ).T
    assert np.sqrt(np.mean(errors**2)) == pytest.approx(report.rmse)
    assert (
        train[:, -1].min() <= predicted.min() and predicted.max() <= train[:, -1].max()
    )


def test_forest_ranks_predictive_feature_first_regardless_of_partitioning(spark):
    rows = np.random.default_rng(4).uniform(0, 2, (200, 7))
    rows[:, -1], rows[:, 0] = 3 * rows[:, 2], 0.5
    rankings = [
        collect_rows(
            rank_feature_importances(
                spark, fit_forest(train_df, len(rows), depth=5), len(rows)
            )
        )
        for train_df in (
            observations(spark, rows),
            observations(spark, rows).repartition(3, "family"),
        )
    ]
    importances = {feature: importance for feature, importance, *_ in rankings[0]}
    assert (rankings[0][0][0], importances["gdp"], sum(importances.values())) == (
        "health",
        0,
        pytest.approx(1),
    )
    assert rankings[0] == rankings[1]


def test_reloaded_forest_scores_every_test_row(spark, awkward_dir):
    scores_df = modeling.forest_holdout_scores(spark, awkward_dir).orderBy("ordinal")
    actual, predicted, errors = np.array(
        collect_rows(scores_df, TARGET, "predicted_score", "prediction_error")
    ).T
    assert list(actual) == list(
        load_observation_matrix(awkward_dir, "split_name = 'test' ORDER BY ordinal")[
            :, -1
        ]
    )
    assert list(errors) == list(np.abs(actual - predicted))


def test_forest_trained_on_single_row_predicts_its_target(spark):
    single_row_df = observations(spark, np.full((1, 7), 1.5))
    forest = fit_forest(single_row_df, 1)
    assert evaluate(forest, single_row_df).mae == pytest.approx(0)
    forest_stage = forest.pipeline.stages[0]
    assert (
        forest_stage.getBootstrap() and forest_stage.getMinWeightFractionPerNode() == 0
    )


def test_forest_is_independent_of_default_parallelism(spark, monkeypatch):
    train_df = observations(spark, np.random.default_rng(4).uniform(0, 2, (1700, 7)))
    rmses = set()
    for cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        rmses.add(
            round(evaluate(fit_forest(train_df, 1700, depth=2), train_df).rmse, 12)
        )
    assert len(rmses) == 1


def test_forest_limits_histogram_memory_without_changing_predictions(
    spark, monkeypatch
):
    train_df = observations(spark, np.random.default_rng(4).uniform(0, 2, (200, 7)))
    default_forest = fit_forest(train_df, 200, depth=3)
    assert default_forest.pipeline.stages[0].getMaxMemoryInMB() <= 32
    monkeypatch.setattr("ladderflow.models.forest._HISTOGRAM_MB_PER_PASS", 1)
    low_memory_forest = fit_forest(train_df, 200, depth=3)
    assert low_memory_forest.pipeline.stages[0].getMaxMemoryInMB() == 1
    assert collect_rows(low_memory_forest.predict(train_df)) == collect_rows(
        default_forest.predict(train_df)
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, data_root):
    ranked_df = modeling.forest_feature_importance(
        spark, f"{data_root}/sf0.001"
    ).orderBy("importance_rank")
    names, importances, ranks, train_counts = zip(*collect_rows(ranked_df))
    assert (sorted(names), ranks, sum(importances)) == (
        sorted(FEATURES),
        (1, 2, 3, 4, 5, 6),
        pytest.approx(1),
    )
    assert list(importances) == sorted(importances, reverse=True)
    assert set(train_counts) == {
        len(load_observation_matrix(f"{data_root}/sf0.001", "split_name = 'train'"))
    }


def test_select_best_model_chooses_among_four_candidates(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    results = modeling.select_best_model(spark, data_dir).collect()
    assert [row.candidate for row in results] == [
        "linear",
        "forest_4",
        "forest_8",
        "forest_12",
    ]
    (chosen,) = [row for row in results if row.is_chosen or row.test_rmse is not None]
    assert (
        chosen == min(results, key=lambda row: row.validation_rmse)
        and chosen.test_rmse > 0
    )
    validation = load_observation_matrix(
        data_dir, f"ordinal > {chosen.fit_rows} AND split_name = 'train'"
    )
    target_mean = load_observation_matrix(data_dir, f"ordinal <= {chosen.fit_rows}")[
        :, -1
    ].mean()
    baseline_rmse = np.sqrt(np.mean((validation[:, -1] - target_mean) ** 2))
    assert all(
        row.validation_rows == len(validation) and row.validation_rmse < baseline_rmse
        for row in results
    )


def test_model_selection_saves_model_with_lowest_validation_rmse(
    spark, awkward_dir, tmp_path
):
    results = select_model(
        spark, get_table_path(awkward_dir, LINES), str(tmp_path), depths=[2]
    ).collect()
    train_count = len(load_observation_matrix(awkward_dir, "split_name = 'train'"))
    fit_count = int(train_count * 0.7)
    fit = load_observation_matrix(awkward_dir, f"ordinal <= {fit_count}")
    validation = load_observation_matrix(
        awkward_dir, f"ordinal > {fit_count} AND split_name = 'train'"
    )
    assert [row[:3] for row in results] == [
        (name, fit_count, train_count - fit_count) for name in ("linear", "forest_2")
    ]
    assert results[0].validation_rmse == pytest.approx(
        metrics(fit_weighted_least_squares(fit), validation)[1]
    )

    (chosen,) = [row for row in results if row.is_chosen or row.test_rmse is not None]
    assert chosen == min(results, key=lambda row: row.validation_rmse)
    saved_model = load_model(spark, str(tmp_path))
    assert evaluate(
        saved_model, load_ordered_split(spark, awkward_dir).test
    ).rmse == pytest.approx(chosen.test_rmse)


@pytest.mark.parametrize(
    ("plan", "column", "expected"),
    [
        (modeling.train_linear_job, "rmse", [None]),
        (modeling.train_forest_job, "rmse", [None]),
        (modeling.linear_model_coefficients, "weight", [None] * 7),
        (modeling.forest_feature_importance, "importance", [0] * 6),
        (modeling.forest_holdout_scores, "ordinal", []),
        (modeling.select_best_model, "candidate", []),
        (modeling.backtest_by_year, "rmse", []),
        (modeling.robust_refit_on_facts, "mean_loss", [None]),
        (live.stream_linear_refit, "weight", [None] * 7),
        (loading.train_then_serve, "source_year", []),
    ],
)
def test_no_model_is_fitted_on_empty_input(spark, empty_dir, plan, column, expected):
    assert [
        value for (value,) in collect_rows(plan(spark, empty_dir), column)
    ] == expected


def test_load_model_raises_when_no_model_is_saved(spark, tmp_path):
    for location in (
        str(tmp_path),
        write_parquet(tmp_path / "models.parquet", LINEAR_MODELS, []),
    ):
        with pytest.raises(NoModelError):
            load_model(spark, location)


def test_earlier_model_versions_stay_loadable(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    old_model, new_model = (
        LinearModel.from_weights(np.arange(7) / divisor) for divisor in (3, 7)
    )
    old_version = registry.save(old_model, train_rows=10)
    registry.save(new_model, train_rows=20)
    assert (registry.load(), registry.load(old_version), registry.train_rows()) == (
        new_model,
        old_model,
        20,
    )
