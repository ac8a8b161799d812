"""Tests for the ML models, validated on holdout sales or against slower reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime
from math import lgamma

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from cohortloom.models import propensity, spend
from cohortloom.models.alive import (
    PARAMETER_RANGE,
    PARAMETERS,
    fit_brand_models,
    summarize_purchase_histories,
)
from cohortloom.models.recommendations import recommend
from cohortloom.models.segments import segment_customers
from cohortloom.models.titles import canonical_titles, with_canonical_titles
from cohortloom.plans import models
from cohortloom.plans.defaults import OPEN_FROM, TRAINING_CUTOFF
from cohortloom.schema import CUSTOMER_COLUMNS, OFFSET, REQUIRED_COLUMNS
from cohortloom.sources.tables import read_clean_lines, read_export_files
from cohortloom.storage.folders import materialize
from cohortloom.storage.tables import current_version
from tests.building import make_export, make_clean_lines, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql

KEY = list(CUSTOMER_COLUMNS)


def to_indexed_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df)).set_index(KEY).sort_index()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def log_loss(probabilities, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_propensity_outperforms_base_rate_on_test_split(spark, medium_dir):
    scores = to_indexed_pandas(models.repeat_propensity(spark, medium_dir))
    train, test = (
        scores[scores["split"] == name].astype({"repeated": bool})
        for name in ("train", "test")
    )
    assert area_under_curve(test["probability"], test["repeated"]) > 0.62
    assert (
        log_loss(test["probability"], test["repeated"])
        < log_loss(train["repeated"].mean(), test["repeated"]) - 0.02
    )


def test_propensity_labels_and_scores_all_customers_and_saves_model(
    spark, awkward_dir, tmp_path
):
    result_df = models.repeat_propensity(spark, awkward_dir, str(tmp_path / "model"))
    expected = {}
    for line in run_sql("customer_lines", awkward_dir):
        first_day = line["first_purchase_day"]
        customer = (line["brand_id"], line["customer_email"])
        split = (
            "train"
            if first_day < TRAINING_CUTOFF
            else "test" if first_day < OPEN_FROM else "open"
        )
        is_repeat = (
            line["is_repeat_purchase"] and 1 <= line["months_since_first_purchase"] <= 6
        )
        expected[customer] = (
            ("open", None)
            if split == "open"
            else max((split, is_repeat), expected.get(customer, ()))
        )
    scores = to_indexed_pandas(result_df)
    assert (
        dict(zip(scores.index, zip(scores["split"], scores["repeated"]))) == expected
        and scores.index.is_unique
    )
    assert scores["probability"].between(0, 1, inclusive="neither").all()
    features = propensity.build_first_date_features(
        read_clean_lines(spark, awkward_dir), TRAINING_CUTOFF, OPEN_FROM
    )
    saved_model = PipelineModel.load(current_version(spark, str(tmp_path / "model")))
    assert_same_rows(propensity.score_propensity(saved_model, features), result_df)


def test_predicted_spend_ranks_customers_and_is_calibrated(spark, medium_dir):
    scores = to_indexed_pandas(models.customer_ltv_prediction(spark, medium_dir))
    assert (
        area_under_curve(scores["predicted_spend"], scores["actual_spend"] > 0) > 0.75
    )
    inlier_totals = scores[scores["past_spend"] < 10_000].sum()
    assert 0.7 < inlier_totals["predicted_spend"] / inlier_totals["actual_spend"] < 1.4
    top_spender = scores.loc[scores["past_spend"].idxmax()]
    assert 0.4 < top_spender["predicted_spend"] / top_spender["actual_spend"] < 2


def test_spend_model_is_robust_to_extreme_outlier(spark, medium_dir):
    outlier_df = make_clean_lines(
        spark,
        make_export(
            [
                ("1", "2022-05-01", "ann", "Mug", "5"),
                ("2", "2023-05-01", "ann", "Mug", "9e13"),
            ]
        ),
    )
    features = materialize(
        spend.build_spend_features(
            read_clean_lines(spark, medium_dir).union(outlier_df), TRAINING_CUTOFF
        )
    )
    scores = to_indexed_pandas(spend.score_spend(spend.fit_spend(features), features))
    inlier_totals = scores[scores["past_spend"] < 10_000].sum()
    assert 0.7 < inlier_totals["predicted_spend"] / inlier_totals["actual_spend"] < 1.4


def test_predicted_spend_has_no_leakage_from_holdout_period(spark, awkward_dir):
    scores = to_indexed_pandas(models.customer_ltv_prediction(spark, awkward_dir))
    sales = pd.DataFrame(run_sql("customer_lines", awkward_dir)).astype(
        {"total_sales": float}
    )
    past, holdout = (
        part.groupby(KEY)["total_sales"].sum()
        for _, part in sales.groupby(sales["day"] >= TRAINING_CUTOFF)
    )
    assert scores["past_spend"].to_dict() == pytest.approx(past.to_dict())
    assert scores["actual_spend"].to_dict() == pytest.approx(
        holdout.reindex(past.index, fill_value=0).to_dict()
    )
    assert scores["predicted_spend"].between(0, 1e6).all()

    features = spend.build_spend_features(
        read_clean_lines(spark, awkward_dir).where("year(day) < 2024"), TRAINING_CUTOFF
    )
    pre_cutoff_scores = to_indexed_pandas(
        spend.score_spend(spend.fit_spend(features), features)
    )
    assert pre_cutoff_scores["predicted_spend"].to_dict() == pytest.approx(
        scores["predicted_spend"].to_dict()
    )


def test_models_handle_single_customer(spark, tmp_path):
    for days in (["2023-05-01"], ["2022-05-01", "2023-05-01"]):
        data_dir = write_tables(
            tmp_path / days[0],
            export_lines=make_export([(day, day, "ann", "Mug", "5") for day in days]),
        )
        assert models.customer_ltv_prediction(
            spark, data_dir
        ).first().predicted_spend == pytest.approx(5, rel=0.01)
    assert (
        0
        < models.repeat_propensity(spark, data_dir, test_from=datetime(2000, 1, 1))
        .first()
        .probability
        < 1
    )
    assert 0 < models.customer_alive_model(spark, data_dir).first().p_alive <= 1
    assert models.customer_segments(spark, data_dir).first().segment == 1


def mean_log_likelihood(
    customers: pd.DataFrame, r: float, alpha: float, a: float, b: float
) -> float:
    x, recency, age = (
        customers[name].to_numpy() for name in ("frequency", "last_days", "age_days")
    )
    frequencies, inverse = np.unique(x, return_inverse=True)
    gamma_terms = np.array(
        [
            lgamma(r + n)
            - lgamma(r)
            + lgamma(a + b)
            + lgamma(b + n)
            - lgamma(b)
            - lgamma(a + b + n)
            for n in frequencies
        ]
    )
    churn_term = np.where(
        x > 0,
        np.log(a / (b + np.maximum(x, 1) - 1)) - (r + x) * np.log(alpha + recency),
        -np.inf,
    )
    return (
        gamma_terms[inverse]
        + r * np.log(alpha)
        + np.logaddexp(-(r + x) * np.log(alpha + age), churn_term)
    ).mean()


def max_likelihood_by_evolution(customers: pd.DataFrame) -> float:
    """Return the highest exact mean log-likelihood found by differential evolution over the full parameter range."""
    rng = np.random.default_rng(0)
    bounds = np.log(PARAMETER_RANGE)
    population = rng.uniform(*bounds, (24, 4))
    fitness = [
        mean_log_likelihood(customers, *np.exp(candidate)) for candidate in population
    ]
    for index in np.tile(np.arange(len(population)), 150):
        base, donor_a, donor_b = rng.choice(population, 3, replace=False)
        trial = np.where(
            rng.random(4) < 0.9, base + 0.6 * (donor_a - donor_b), population[index]
        ).clip(*bounds)
        trial_fitness = mean_log_likelihood(customers, *np.exp(trial))
        if trial_fitness > fitness[index]:
            population[index], fitness[index] = trial, trial_fitness
    return max(fitness)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_alive_model_is_maximum_likelihood_fit(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    customers = to_indexed_pandas(models.customer_alive_model(spark, data_dir))
    end_dates = {
        row["brand_id"]: row["end_date"] for row in run_sql("brand_ends", data_dir)
    }
    purchase_dates = defaultdict(set)
    for line in run_sql("customer_lines", data_dir):
        if (line["total_sales"] or 0) > 0:
            purchase_dates[line["brand_id"], line["customer_email"]].add(
                line["day"].date()
            )
    assert sorted(
        customers[["frequency", "last_days", "age_days"]].itertuples()
    ) == sorted(
        (
            key,
            len(dates) - 1,
            (max(dates) - min(dates)).days,
            (end_dates[key[0]] - min(dates)).days,
        )
        for key, dates in purchase_dates.items()
    )
    odds = customers.eval(
        "a / (b + frequency - 1) * ((alpha + age_days) / (alpha + last_days)) ** (r + frequency)"
    )
    assert np.allclose(
        customers["p_alive"], np.where(customers["frequency"] == 0, 1, 1 / (1 + odds))
    )
    for _, brand_customers in customers.groupby("brand_id"):
        (params,) = brand_customers[list(PARAMETERS)].drop_duplicates().to_numpy()
        assert PARAMETER_RANGE[0] <= params.min() and params.max() <= PARAMETER_RANGE[1]
        if len(brand_customers) >= 200:
            assert (
                mean_log_likelihood(brand_customers, *params)
                > max_likelihood_by_evolution(brand_customers) - 0.001
            )


def test_alive_model_converges_from_poor_initialization(spark, medium_dir):
    histories = summarize_purchase_histories(read_clean_lines(spark, medium_dir))
    brand, brand_customers = max(
        to_indexed_pandas(histories).groupby("brand_id"),
        key=lambda group: len(group[1]),
    )
    fitted = fit_brand_models(
        histories.where(histories["brand_id"] == brand), bin_width=3
    ).first()
    assert (
        mean_log_likelihood(brand_customers, *fitted[1:])
        > max_likelihood_by_evolution(brand_customers) - 0.0001
    )


def test_segmentation_has_low_inertia_and_is_deterministic(spark, medium_dir):
    lines = read_clean_lines(spark, medium_dir)
    customers = to_indexed_pandas(segment_customers(lines))
    points = np.log1p(
        customers[["recency_days", "orders", "total_spent"]].clip(lower=0)
    ).to_numpy()
    points = points / points.std(axis=0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in np.unique(labels)
            ]
        )

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 5)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(40):
            labels = squared_distances(labels).argmin(axis=0)
        return squared_distances(labels).min(axis=0).sum()

    labels = customers["segment"].to_numpy() - 1
    mean_spend = customers.groupby("segment")["total_spent"].mean()
    assert (
        list(mean_spend.index) == [1, 2, 3, 4, 5] and mean_spend.is_monotonic_increasing
    )
    assert (squared_distances(labels).argmin(axis=0) == labels).mean() >= 0.99
    assert np.choose(labels, squared_distances(labels)).sum() < 1.15 * min(
        map(compute_kmeans_inertia, range(10))
    )
    assert to_indexed_pandas(segment_customers(lines.repartition(7))).equals(customers)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_age_and_calendar_effects_reproduce_marginal_totals(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    cell_key = ["brand_id", "cohort", OFFSET]
    cells = pd.DataFrame(
        collect_rows(models.age_period_cohort_effects(spark, data_dir))
    )
    grid = pd.DataFrame(run_sql("ltv_curve_carried_forward", data_dir)).query(
        f"{OFFSET} > 0"
    )
    observed = pd.DataFrame(run_sql("stream_cohort_cells", data_dir))
    columns = [*cell_key, "cohort_size", "repeat_purchasers"]
    expected = grid.merge(observed, "left", columns[:-1]).fillna(0)
    assert sorted(cells[columns].to_numpy().tolist()) == sorted(
        expected[columns].to_numpy().tolist()
    )
    for margin, factor in [
        (OFFSET, "base_rate"),
        ("purchase_month", "calendar_factor"),
    ]:
        groups = cells.groupby(["brand_id", margin])
        assert (groups[factor].nunique() == 1).all() and (cells[factor] >= 0).all()
        assert np.allclose(
            groups["expected_repeaters"].sum(),
            groups["repeat_purchasers"].sum(),
            0.001,
            0.01,
        )
    for _, brand_cells in cells.groupby("brand_id"):
        assert np.average(
            brand_cells["calendar_factor"], weights=brand_cells["cohort_size"]
        ) == pytest.approx(1)
    sums = cells.groupby(cell_key[:2])[
        ["repeat_purchasers", "expected_repeaters"]
    ].transform("sum")
    assert np.allclose(
        cells["cohort_index"],
        sums["repeat_purchasers"] / sums["expected_repeaters"],
        equal_nan=True,
    )


def test_segmentation_does_not_explode_or_sort_points(spark, monkeypatch, capsys):
    sales = [
        ("1", "2024-01-01", f"buyer {n}", "Mug", str(10 ** (n % 5))) for n in range(50)
    ]
    lines = make_clean_lines(spark, make_export(sales))
    original_collect = type(lines).collect

    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    monkeypatch.setattr(type(lines), "collect", explain_and_collect)
    segments = segment_customers(lines)
    plans = capsys.readouterr().out
    assert "axis_0" in plans and "Generate" not in plans and "Sort" not in plans
    sizes = segments.groupBy("segment", "total_spent").count().collect()
    assert sorted(sizes) == [(power + 1, 10**power, 10) for power in range(5)]


def test_fewer_distinct_points_give_fewer_segments(spark):
    sales = [
        ("1", "2024-01-01", amount + suffix, "Mug", amount)
        for amount in ("-5", "0", "7", "7.0001")
        for suffix in "ab"
    ]
    segments = (
        segment_customers(make_clean_lines(spark, make_export(sales)))
        .select("total_spent", "segment")
        .distinct()
    )
    assert sorted(segments.collect()) == [(-5, 1), (0, 1), (7, 2), (7.0001, 3)]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_recommendations_are_unpurchased_complete_and_outperform_bestsellers(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    buyer_counts = defaultdict(Counter)
    recs = defaultdict(list)
    for line in run_sql("customer_lines", data_dir):
        if line["product_title"] is not None and line["day"].year <= 2024:
            (purchased if line["day"].year < 2024 else holdout)[
                line["brand_id"], line["customer_email"]
            ].add(line["product_title"])
    for (brand, _), titles in purchased.items():
        buyer_counts[brand].update(titles)
    for row in (
        models.next_product_recommendations(spark, data_dir)
        .orderBy("position")
        .collect()
    ):
        recs[row.brand_id, row.customer_email].append(row)

    hits = bestseller_hits = 0
    for customer, titles in purchased.items():
        popularity, rows = buyer_counts[customer[0]], recs.pop(customer, [])
        candidates = sorted(
            popularity.keys() - titles, key=lambda title: (-popularity[title], title)
        )
        recommended = {row.product_title for row in rows}
        scores = [row.score for row in rows]
        assert recommended <= set(candidates) and len(recommended) == len(
            candidates[:5]
        )
        assert [row.position for row in rows] == list(
            range(1, len(recommended) + 1)
        ) and scores == sorted(scores, reverse=True)
        hits += bool(recommended & holdout[customer])
        bestseller_hits += bool(set(candidates[:5]) & holdout[customer])
    assert not recs
    # The awkward_dir data is random, so it has no signal for the model to learn.
    assert tables == "awkward_dir" or hits > 1.1 * bestseller_hits


def test_single_old_purchase_influences_recommendations(spark):
    baskets = {
        "ann": ["Tea", *"ABCD" * 2],
        "bob": ["Tea", "Zest"],
        "cat": ["Tea", "Zest"],
        "dan": ["E"],
        "eve": ["E"],
    }
    sales = [
        (email, f"2023-0{month}-01", email, title, "1")
        for email, titles in baskets.items()
        for month, title in enumerate(titles, start=1)
    ]
    recs = (
        recommend(make_clean_lines(spark, make_export(sales)))
        .where("customer_email = 'ann'")
        .orderBy("position")
        .collect()
    )
    assert [row.product_title for row in recs] == ["Zest", "E"]


def test_recommendations_are_not_materialized_and_are_independent_of_broadcast_keys(
    spark, monkeypatch
):
    sales = [
        (
            "1",
            "2023-01-01",
            f"buyer {n}",
            f"title {(n + step * (n // 40 + 1)) % 40}",
            "1",
        )
        for n in range(400)
        for step in range(3)
    ]
    lines = make_clean_lines(spark, make_export(sales))
    row_counts = []
    expected = collect_rows(recommend(lines))

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "cohortloom.models.recommendations.materialize", materialize_and_count
    )
    monkeypatch.setattr(
        "cohortloom.models.recommendations.MOST_HOT_KEYS", 7, raising=False
    )
    assert_same_rows(recommend(lines), expected)
    assert len(expected) == 5 * 400 and max(row_counts) <= 40 * 40


def test_required_columns_are_inferred_despite_arbitrary_headers(
    spark, small_dir, tmp_path
):
    file_shapes = {row["url"]: row for row in run_sql("file_shapes", small_dir)}
    files = dict(read_export_files(spark, small_dir).collect())
    valid_urls = sorted(
        url
        for url, row in file_shapes.items()
        if row["status"] == "ok" and not row["missing_columns"] and row["n_records"] > 5
    )
    expected = {("untitled", "product_title"): None, ("untitled", "total_sales"): "Net"}
    for url in valid_urls[::3]:
        for index, name in enumerate(REQUIRED_COLUMNS):
            files[url] = files[url].replace(
                name.encode(),
                f"column {index}".encode(),
                file_shapes[url]["header"].count(name),
            )
            expected[url, name] = f"column {index}"
    files["untitled"] = (
        b"order_id,day,customer_email,Net,Units,Source\n4110000001,2024-01-05,ann@example.com,12.50,2,web\n"
    )
    data_dir = write_tables(
        tmp_path / "in",
        export_files=[(url, files[url]) for url in [*valid_urls, "untitled"]],
    )
    mappings = models.map_renamed_columns(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert {
        (row.url, row.required_column): row.source_column for row in mappings
    } == expected
    version_dir = current_version(spark, str(tmp_path / "out"))
    recovered_df = spark.read.parquet(f"{version_dir}/recovered_lines").where(
        "url != 'untitled'"
    )
    assert_same_rows(
        recovered_df,
        [
            row
            for row in run_sql("csv_scan", small_dir)
            if row["url"] in valid_urls[::3]
        ],
    )


def test_product_variants_map_to_canonical_title(spark):
    products = {
        "Rosé Mug": [
            "Rosé Mug",
            "Rosé Mug",
            "Rose\u0301 Mug",
            "ROSÉ  MUG ",
            'Rosé Mug engraved "a\nb"',
            "Rosé Mug - Large XL",
        ],
        "Rosé Mug Refill": [
            "Rosé Mug Refill",
            "mini Rosé Mug Refill",
            "Rosé Mug Refill, 2-pack",
            "Rosé Mug Refill (250 ml)",
        ],
        '12" Pan': ['12" Pan', '12" Pan', '10" Pan'],
        "Ring": ['Ring engraved "x"', "Ring - Personalised: Ann"],
        "Vitamin L": ["Vitamin L"],
        "Vitamin": ["Vitamin", "Vitamin S\\M", "Vitamin, M"],
        "Engraved Pen": ["Engraved Pen"],
        "XL": ["XL"],
        " ": [" "],
    }
    titles = [title for variants in products.values() for title in variants]
    lines = make_clean_lines(
        spark,
        make_export(
            [("1", "2024-01-01", "ann", title, "1") for title in [*titles, None]]
        ),
    )
    expected = {
        title: name for name, variants in products.items() for title in variants
    }
    assert sorted(
        canonical_titles(lines).select("product_title", "canonical_title").collect()
    ) == sorted(expected.items())
    canonical_rows = with_canonical_titles(lines).orderBy("row_seq").collect()
    assert [row.product_title for row in canonical_rows] == [
        *map(expected.get, titles),
        None,
    ]


def test_canonical_cells_match_cells_from_normalized_titles(spark, tmp_path):
    def write_dataset(name: str, titles: list[str | None]) -> str:
        sales = [
            (str(index), f"2024-0{index + 1}-01", "abc"[index % 3], title, "4")
            for index, title in enumerate(titles)
        ]
        return write_tables(tmp_path / name, export_lines=make_export(sales))

    raw_dir = write_dataset(
        "untidy", ["Mug XL", 'Mug engraved "b"', None, "Mug", "Tea"]
    )
    reference_cells = run_sql(
        "cohort_cells", write_dataset("tidy", ["Mug", "Mug", None, "Mug", "Tea"])
    )
    expected = [row for row in reference_cells if row.pop("cohort_type") != "Month"]
    assert_same_rows(models.canonical_product_cells(spark, raw_dir), expected)
