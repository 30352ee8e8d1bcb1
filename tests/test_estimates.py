"""Jobs whose results are estimates or fitted models, checked against exact or brute-force
answers computed here."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from millrace.operators.records import decode_purchases
from millrace.plans import cars, purchases
from millrace.sources.tables import read_table


def test_daily_unique_ids_within_tolerance(spark, sf001):
    est = {r["start"]: r["unique_ids"] for r in purchases.approx_daily_unique_purchases(spark, sf001).collect()}
    decoded = decode_purchases(read_table(spark, sf001, "purchase_records"), keep=()).where("id IS NOT NULL AND time IS NOT NULL")
    exact = {r["start"]: r["n"] for r in decoded.groupBy(F.window("time", "1 day").start.alias("start"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        allowed = 2 if n <= 100 else 0.1 * n
        assert abs(est[day] - n) <= allowed, (day, est[day], n)


def test_quantity_quantiles_rank_within_one_percent(spark, sf001):
    est = {r["item"]: r for r in purchases.approx_item_quantity_quantiles(spark, sf001).collect()}
    decoded = decode_purchases(read_table(spark, sf001, "purchase_records"), keep=()).where("item IS NOT NULL AND quantity IS NOT NULL")
    exact = {r["item"]: sorted(r["q"]) for r in decoded.groupBy("item").agg(F.collect_list("quantity").alias("q")).collect()}
    assert est.keys() == exact.keys()
    for item, values in exact.items():
        n = len(values)
        assert est[item]["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            rank = math.ceil(p * n)
            window = values[max(0, rank - 1 - tol): rank + tol]
            assert est[item][col] in window, (item, col, est[item][col], rank)


def test_linear_fit_matches_least_squares(spark, sf001):
    fit = {r["term"]: (r["coefficient"], r["n"]) for r in cars.car_mpg_linear_fit(spark, sf001).collect()}
    rows = cars._complete_specs(cars.decode_cars(read_table(spark, sf001, "car_lines")), ["Miles_per_Gallon"])
    data = np.array([[float(r[c]) for c in cars.SPECS] + [r["Miles_per_Gallon"]] for r in rows.collect()])
    x = np.column_stack([np.ones(len(data)), data[:, :-1]])
    beta, *_ = np.linalg.lstsq(x, data[:, -1], rcond=None)
    assert fit["intercept"][1] == len(data)
    for term, b in zip(["intercept", *cars.SPECS], beta):
        assert math.isclose(fit[term][0], b, rel_tol=1e-6, abs_tol=1e-6), (term, fit[term][0], b)


def test_origin_classifier_reports_held_out_accuracy(spark, sf001):
    row = cars.car_origin_classifier(spark, sf001).first()
    complete = cars._complete_specs(
        cars._with_model_year(cars.decode_cars(read_table(spark, sf001, "car_lines"))),
        ["Miles_per_Gallon", "model_year", "Origin"],
    )
    # A repeated car must not be both learned from and tested on.
    distinct = complete.select(*cars.CLASSIFIER_FEATURES, "Origin").distinct().count()
    assert row["train_rows"] + row["test_rows"] == distinct < complete.count()
    assert row["test_rows"] > 0 and 0.0 <= row["accuracy"] <= 1.0
    assert row["accuracy"] >= row["baseline_accuracy"] - 0.1


def test_clusters_cover_complete_cars(spark, sf001):
    clusters = cars.car_spec_clusters(spark, sf001).collect()
    complete = cars._complete_specs(cars.decode_cars(read_table(spark, sf001, "car_lines")), ["Miles_per_Gallon"]).count()
    assert len(clusters) == 4
    assert sum(r["cars"] for r in clusters) == complete


def test_arrival_lag_quantiles_rank_within_one_percent(spark, sf001):
    est = {r["arrival_date"]: r for r in purchases.purchase_arrival_lag(spark, sf001).collect()}
    decoded = decode_purchases(read_table(spark, sf001, "purchase_records"), keep=("timestamp",)).where("time IS NOT NULL")
    lag = (F.unix_micros("timestamp") - F.unix_micros("time")) / F.lit(1_000_000.0)
    exact = {r["d"]: sorted(r["lags"]) for r in decoded.groupBy(F.to_date("timestamp").alias("d"))
             .agg(F.collect_list(lag).alias("lags")).collect()}
    assert est.keys() == exact.keys()
    for day, lags in exact.items():
        n = len(lags)
        row = est[day]
        assert row["records"] == n and row["max_lag_seconds"] == lags[-1]
        assert row["later_than_delay"] == sum(x > 3600 for x in lags)
        assert row["ahead_of_arrival"] == sum(x < 0 for x in lags)
        tol = max(1, math.floor(0.01 * n))
        for p, col in ((0.5, "p50_lag_seconds"), (0.9, "p90_lag_seconds")):
            rank = math.ceil(p * n)
            assert row[col] in lags[max(0, rank - 1 - tol): rank + tol], (day, col)
