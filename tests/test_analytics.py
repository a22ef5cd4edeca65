"""Churn scores against held-out outcomes; clusters as a stable k-means partition."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopwarehouse import jobs
from shopwarehouse.plans import analytics, staging
from shopwarehouse.plans.analytics import CLUSTER_FEATURES
from shopwarehouse.sources.tables import ShopTables
from tests.conftest import data_dir


def _tables(spark):
    return ShopTables(spark, os.path.join(data_dir(), "sf0.01"))


def test_churn_model_beats_chance_on_held_out_customers(spark):
    t = _tables(spark)
    data = analytics.churn_training_set(*jobs._landed_before(t, jobs.AS_OF - dt.timedelta(days=90)), jobs._known_orders(t, t.shop_orders), jobs.AS_OF)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(5))
    train, held_out = data.where(bucket != 0), data.where(bucket == 0)
    model = analytics.churn_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(held_out))
    assert auc > 0.6, auc


def test_churn_scores_every_known_ordering_customer(spark):
    t = _tables(spark)
    rows = jobs.churn_prediction(spark, t.root).collect()
    known = {r[0] for r in staging.stg_customers(t.shoppers).select("customer_id").collect()}
    ordering = {r[0] for r in t.shop_orders.where("not is_guest and order_date is not null").select("customer_id").collect()}
    assert {r["customer_id"] for r in rows} == known & ordering
    assert len({r["customer_id"] for r in rows}) == len(rows) > 0
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)


def test_clusters_are_a_stable_partition(spark):
    out = jobs.customer_clusters(spark, os.path.join(data_dir(), "sf0.01")).toPandas()
    x = out[CLUSTER_FEATURES].to_numpy(dtype=float)
    std = x.std(axis=0, ddof=1)
    std[std == 0] = 1.0
    z = (x - x.mean(axis=0)) / std
    labels = out["cluster"].to_numpy()
    ids = sorted(set(labels))
    assert len(ids) == 5
    centres = np.stack([z[labels == k].mean(axis=0) for k in ids])
    nearest = np.array(ids)[np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == labels).mean() > 0.99
    dist = np.sqrt(((z - centres[np.searchsorted(ids, labels)]) ** 2).sum(axis=1))
    assert np.allclose(dist, out["distance_to_centre"].to_numpy(), atol=1e-3)


def _reads_stored_rows(df) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "Join" not in plan and "Window" not in plan


def test_clusters_are_found_on_features_computed_once(spark):
    assert _reads_stored_rows(jobs.customer_clusters(spark, os.path.join(data_dir(), "sf0.001")))


def test_churn_model_learns_from_features_computed_once(spark, monkeypatch):
    trained, model = [], analytics.churn_model
    monkeypatch.setattr(analytics, "churn_model", lambda training: trained.append(training) or model(training))
    jobs.churn_prediction(spark, os.path.join(data_dir(), "sf0.001"))
    assert [_reads_stored_rows(df) for df in trained] == [True]
