import math

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from patronkit import cli
from patronkit.models.tree_growth import TreeGrower
from patronkit.plans.sizing import queries, scoring
from patronkit.plans.sizing.bodies import CHEST, FEMALE_SIZES, MALE, MALE_SIZES
from patronkit.runtime import create_small_df
from patronkit.sources.delimited import write_csv
from patronkit.sources.tables import read_table
from tests.builders import get_latest_scratch_dir, read_pandas_table, table


@pytest.fixture(scope="module")
def sized(spark, data_dir):
    return (
        queries.garment_size_batch_scoring(spark, data_dir)
        .toPandas()
        .set_index("row_id")
    )


def test_reloaded_model_scores_full_survey_and_matches_original(data_dir, sized):
    raw = read_pandas_table(data_dir, "measurements").set_index("row_id")
    scored = sized.loc[raw.index]
    features = raw[["weight", "stature"]]
    train = features[scored.split_name == "train"]
    is_measured = (features > 0).all(axis=1) & (raw.sex > 0)
    is_in_range = ((features >= train.min()) & (features <= train.max())).all(axis=1)
    status = np.select(
        [~is_measured, ~is_in_range], ["unmeasured", "out_of_range"], "sized"
    )
    assert len(sized) == len(raw) and scored.status.tolist() == status.tolist()
    assert (scored.predicted_chest.notna() == (status == "sized")).all()

    scored = scored[status == "sized"]
    assert scored[CHEST].isna().any()
    for person in scored.itertuples():
        chart = MALE_SIZES if raw.sex[person.Index] == MALE else FEMALE_SIZES
        assert (
            person.predicted_size
            == max(s for s in chart if s[0] <= person.predicted_chest)[1]
        )
    test = scored[scored.split_name == "test"]
    assert np.allclose(
        test.predicted_chest, test.chest_before_saving, rtol=1e-12, atol=0
    )
    assert test.predicted_chest.corr(test[CHEST]) >= 0.85


def test_cli_reuses_saved_model_to_score_new_data(
    spark, data_dir, sized, tmp_path, monkeypatch
):
    monkeypatch.setattr(RandomForestRegressor, "fit", None)
    monkeypatch.setattr(TreeGrower, "grow", None)
    model_arg = f"--model {get_latest_scratch_dir(spark, 'size-model')}"
    write_csv(read_table(spark, data_dir, "measurements"), f"{tmp_path}/raw")
    cli.main(f"train-size --input {tmp_path}/raw {model_arg}".split())

    rows = [
        ("sized", 1, 450.0, 1550),
        ("sized", 1, 450.0, 1550),
        ("out_of_range", 2, 450.0, 9000),
    ]
    rows += [
        ("unmeasured", *person) for person in [(0, 450.0, 1550), (1, math.nan, 1550)]
    ]
    rows += [("unmeasured", None, None, None)]
    people = create_small_df(
        spark, rows, "row string, sex int, weight double, stature int"
    )
    people.write.parquet(f"{tmp_path}/people")
    cli.main(
        f"recommend-sizes --input {tmp_path}/people {model_arg} --output {tmp_path}/out".split()
    )
    scored = spark.read.parquet(f"{tmp_path}/out").collect()
    assert len(scored) == len(rows) and all(
        person.row == person.status for person in scored
    )
    assert all(
        (person.predicted_size is None) == (person.row != "sized") for person in scored
    )


def test_missing_model_raises_and_empty_training_set_gives_no_predictions(
    spark, tmp_path
):
    people = table(
        spark, "measurements", [{"row_id": 1, "sex": 1, "weight": 450, "stature": 1550}]
    )
    with pytest.raises(FileNotFoundError):
        scoring.recommend_sizes(people, str(tmp_path))
    scored = scoring.train_and_predict_sizes(people, str(tmp_path))
    assert scored.collect() == [(1, "out_of_range", None, None, None, None, None)]
