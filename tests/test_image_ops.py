"""Image neighbourhoods and image LIME on small made-up images."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from glassbox.operators import surrogate
from glassbox.plans import images as jobs


def test_image_neighbourhood_masks_and_weights(spark):
    df = spark.createDataFrame([(1, 4), (2, 9), (3, 1)], "id long, d int")
    nb = surrogate.image_neighbourhood(df.repartition(2), "id", "d", num_samples=200, seed=3)
    rows = nb.collect()
    assert len(rows) == 600
    for r in rows:
        want = surrogate.segment_masks(r["id"], len(r["mask"]), 200, 3)[r["sample"]]
        assert r["mask"] == want.tolist()
        assert r["n_kept"] == sum(r["mask"])
        if r["sample"] == 0:
            assert all(r["mask"]) and r["weight"] == 1.0
    share = np.mean([m for r in rows if r["id"] == 2 and r["sample"] > 0 for m in r["mask"]])
    assert 0.4 < share < 0.6


def test_explained_images_are_one_right_and_one_wrong_per_class(spark, sf001):
    found = jobs.image_explain_job(spark, sf001, num_samples=60).select("img_id", "birdtype", "prediction", "correct", "method").distinct().collect()
    picked = {(r["birdtype"], r["correct"]): r["img_id"] for r in found}
    assert len({r["img_id"] for r in found}) == len(picked) and len(found) == 2 * len(picked)
    assert all(r["correct"] == (r["birdtype"] == r["prediction"]) for r in found)
    truth = {r["img_id"]: r["birdtype"] for r in jobs.labelled_images(spark, sf001).where("status = 'ok'").collect()}
    assert all(truth[i] == kind for (kind, _), i in picked.items())


def test_table_images_have_several_segments(spark, sf001):
    rows = jobs.image_segments(spark, sf001).collect()
    assert all(r["n_segments"] == len(set(r["segments"])) and len(r["segments"]) == r["height"] * r["width"] for r in rows)
    assert np.mean([r["n_segments"] for r in rows]) > 5
