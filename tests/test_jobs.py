"""Jobs built from other jobs agree with their parts over the sf0.01 tables."""

from __future__ import annotations

from glassbox.plans import reviews
from tests.compare import rows_of_spark


def test_robustness_sweep_is_the_union_of_its_noises(spark, sf001):
    whole = rows_of_spark(reviews.robustness_sweep(spark, sf001))
    parts = rows_of_spark(reviews.text_robustness_job(spark, sf001)) + \
        rows_of_spark(reviews.typo_robustness(spark, sf001))
    assert whole == parts
    assert len(whole) == 3


def test_stack_results_keeps_both_selections(spark, sf001):
    stacked = reviews.stack_results(spark, sf001)
    counts = {r["selection"]: r["count"] for r in stacked.groupBy("selection").count().collect()}
    assert counts["top_confident"] == reviews.top_confident_per_class(spark, sf001).count()
    assert counts["confusion_example"] == reviews.confusion_examples(spark, sf001).count()


def test_labelled_images_match_a_brute_force_version(spark, sf001):
    import pyarrow.parquet as pq

    from glassbox.functions.png import decode_png
    from glassbox.plans import images

    # Words that make a species a water bird.
    water = {"albatross", "auklet", "cormorant", "frigatebird", "fulmar", "gull", "jaeger", "kittiwake",
             "pelican", "puffin", "tern", "gadwall", "grebe", "mallard", "merganser", "guillemot", "loon"}
    manifest = pq.read_table(f"{sf001}/image_manifest.parquet").to_pylist()
    splits = {r["img_id"]: r["split"] for r in pq.read_table(f"{sf001}/image_splits.parquet").to_pylist()}
    files = {r["path"]: r["content"] for r in pq.read_table(f"{sf001}/image_files.parquet").to_pylist()}
    want = {}
    for m in manifest:
        fields = m["img_filename"].split("/")[0].split(".")
        species = fields[1].lower() if len(fields) > 1 and fields[1] else None
        birdtype = None if species is None else (0 if water & set(species.split("_")) else 1)
        split = splits.get(m["img_id"])
        content = files.get("file:/data/birds/images/" + m["img_filename"])
        status, pixels = "missing", (None, None, None)
        if content is not None:
            try:
                pixels, status = decode_png(content), "ok"
            except Exception:
                status = "corrupt"
        want[m["img_id"]] = (species, birdtype, None if split is None else split == 1, status, *pixels)
    got = {r["img_id"]: (r["species"], r["birdtype"], r["train"], r["status"], r["height"], r["width"],
                         None if r["data"] is None else bytes(r["data"]))
           for r in images.labelled_images(spark, sf001).collect()}
    assert got == want
    assert {v[3] for v in want.values()} >= {"ok", "missing"}


def test_image_tensors_match_a_brute_force_version(spark, sf001):
    import numpy as np
    import pyarrow.parquet as pq

    from glassbox.functions.png import decode_png
    from glassbox.plans import images

    want = {}
    for r in pq.read_table(f"{sf001}/image_files.parquet").to_pylist():
        try:
            h, w, data = decode_png(r["content"])
        except Exception:
            continue
        want[r["path"]] = (h, w, data)
    out = images.image_to_tensor(spark, sf001).collect()
    assert {r["path"] for r in out} == set(want)
    for r in out:
        h, w, data = want[r["path"]]
        assert list(r["shape"]) == [3, h, w]
        pixels = np.frombuffer(data, dtype=np.uint8).reshape(h, w, 3)
        expected = (pixels.astype(np.float32) / np.float32(255.0)).transpose(2, 0, 1).ravel()
        assert np.allclose(np.asarray(r["tensor"], dtype=np.float32), expected, atol=1e-7)
        assert bytes(r["roundtrip"]) == data


def test_grid_segments_match_a_brute_force_version(spark, sf001):
    import math

    from glassbox.plans import images

    for r in images.grid_segments(spark, sf001).collect():
        h, w = r["height"], r["width"]
        per_row = math.ceil(w / 4)
        want = [(y // 4) * per_row + x // 4 for y in range(h) for x in range(w)]
        assert list(r["segments"]) == want
        assert r["n_segments"] == math.ceil(h / 4) * per_row == len(set(want))


def test_resized_images_stay_within_each_channels_range(spark, sf001):
    import numpy as np

    from glassbox.plans import images

    original = {r["path"]: r for r in images.image_scan(spark, sf001).where("ok").collect()}
    for r in images.image_resize(spark, sf001).collect():
        assert (r["height"], r["width"]) == (224, 224)
        out = np.frombuffer(bytes(r["data"]), dtype=np.uint8).reshape(224, 224, 3)
        o = original[r["path"]]
        src = np.frombuffer(bytes(o["data"]), dtype=np.uint8).reshape(o["height"], o["width"], 3)
        # Bilinear resampling averages neighbours, so it never leaves a channel's range.
        assert (out.min(axis=(0, 1)) >= src.min(axis=(0, 1))).all()
        assert (out.max(axis=(0, 1)) <= src.max(axis=(0, 1))).all()
