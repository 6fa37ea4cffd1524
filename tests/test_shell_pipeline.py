"""Laws of the shell regression pipeline: the CSV copy round-trips, scaled measures
have mean 0 and deviation 1, indicators are exclusive, splits cover every row, and
the training set keeps every spine row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import shell_pipeline as sp
from quarry.session import unique_name, work_dir
from quarry.sources.tables import read_table
from tests.conftest import canonical


def test_ingest_csv_copy_reads_back_the_same_rows(spark, odd_dir):
    base = work_dir(spark, "shells")
    raw = read_table(spark, odd_dir, "shell_measures")
    stored = sp.ingest(raw, f"{base}/csv", f"{base}/table")
    assert stored.columns == [sp.normalized_name(n) for n in sp.DELIVERED_NAMES]
    assert stored.count() == raw.count()
    back = sp.read_csv_copy(spark, f"{base}/csv", stored.schema)
    assert canonical(back.toPandas()) == canonical(stored.toPandas())
    again = sp.ingest(raw, f"{base}/csv", f"{base}/table")
    assert again.count() == raw.count()


def test_prepared_measures_are_standardized_and_indicators_exclusive(spark, odd_dir):
    prepared = sp.prepared_table(spark, odd_dir)
    stats = prepared.agg(*[F.avg(c).alias(f"m_{c}") for c in sp.MEASURES],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in sp.MEASURES]).first()
    for c in sp.MEASURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1.0) < 1e-9 or stats[f"s_{c}"] == 0
    assert prepared.where(sum(F.col(c) for c in sp.INDICATORS) > 1).count() == 0
    idx = sorted(r[0] for r in prepared.select(sp.INDEX).collect())
    assert idx == list(range(len(idx)))


def test_splits_cover_every_row_once(spark, odd_dir):
    parts = sp.abalone_split_store(spark, odd_dir).toPandas()
    n = len(parts)
    assert parts["index"].is_unique
    train_end, valid_end = sp.split_bounds(n)
    assert (parts.split == "train").sum() == train_end
    assert (parts.split == "test").sum() == n - valid_end


def test_training_set_keeps_spine_rows_without_features(spark, odd_dir):
    prepared = sp.prepared_table(spark, odd_dir)
    features = sp.create_feature_table(spark, prepared.where(F.col(sp.INDEX) % 2 == 0),
                                       unique_name("shells.features"), work_dir(spark, "f"))
    spine = prepared.select(sp.INDEX, sp.LABEL)
    out = sp.training_set(spine, features)
    assert out.count() == spine.count()
    assert out.where((F.col(sp.INDEX) % 2 == 1) & F.col("length").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        sp.training_set(prepared.select(sp.INDEX, "length"), features)


def test_feature_table_refuses_repeated_keys_and_existing_names(spark, odd_dir):
    prepared = sp.prepared_table(spark, odd_dir)
    with pytest.raises(ValueError):
        sp.create_feature_table(spark, prepared.unionByName(prepared.limit(1)), unique_name("shells.features"),
                                work_dir(spark, "f"))
    name = unique_name("shells.features")
    sp.create_feature_table(spark, prepared, name, work_dir(spark, "f"))
    with pytest.raises(ValueError):
        sp.create_feature_table(spark, prepared, name, work_dir(spark, "f"))


def test_headerless_lines_are_read_by_position_and_bad_ones_kept_apart(spark, tmp_path):
    # Lines made up for the test: two good ones, then three malformed ones.
    good = ["1, M ,0.5,NaN,,1.0,0.4,0.2,0.3,9,reef,2024-01-02T03:04:05.678901Z",
            "2,,0.5,0.4,0.1,1.0,0.4,0.2,0.3,,reef,2024-01-02T03:04:05.000000Z"]
    bad = ["3,M,0.5,0.4,0.1", good[0] + ",more", good[0].replace(",9,", ",nine,")]
    lines = spark.createDataFrame([(v,) for v in good + bad], "value string")
    table = sp.ingest_lines(lines, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    first, second = table.orderBy("specimen_id").collect()
    assert (first.sex, first.height, first.rings) == (" M ", None, 9.0) and first.diameter != first.diameter
    assert first.collected_at.microsecond == 678901
    assert second.sex is None and second.rings is None
    assert sorted(r.value for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()) == sorted(bad)
