"""Jobs over the bird-image catalogue: annotations, decoding, segments, scoring
and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.functions import paths
from glassbox.functions.imaging import IMAGENET_MEAN
from glassbox.operators import annotations, images, selection, surrogate, training
from glassbox.session import fresh_dir
from glassbox.sources import csv as csv_io
from glassbox.sources.images import decode_column
from glassbox.sources.images import image_scan as scan_files
from glassbox.sources.tables import read_table

# Folder the image files were listed from; manifest names are relative to it.
IMAGE_ROOT = "file:/data/birds/images/"
SEED = 33


def _manifest(spark, d):
    return read_table(spark, d, "image_manifest")


def _splits(spark, d):
    return read_table(spark, d, "image_splits")


def _files(spark, d):
    return read_table(spark, d, "image_files")


def _decoded(spark, d) -> DataFrame:
    """Decodable images: path, height, width, data."""
    return scan_files(_files(spark, d)).where(F.col("ok")).select("path", "height", "width", "data")


# ---------------------------------------------------------------- annotations

def path_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder, species and base name of every image file name."""
    m = _manifest(spark, tables_dir)
    return m.select("img_id", paths.folder("img_filename").alias("folder"),
                    paths.species("img_filename").alias("species"),
                    paths.base_name("img_filename").alias("base_name"))


def keyword_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water bird (0) or land bird (1) for every distinct species."""
    sp = _manifest(spark, tables_dir).select(paths.species("img_filename").alias("species"))
    return sp.where(F.col("species").isNotNull()).distinct() \
        .select("species", paths.bird_type("species").alias("birdtype"))


def num_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images, distinct species and distinct bird types in the catalogue."""
    sp = paths.species("img_filename")
    m = _manifest(spark, tables_dir).select(sp.alias("species"), paths.bird_type(sp).alias("birdtype"))
    return m.agg(F.count(F.lit(1)).alias("n_images"), F.count_distinct("species").alias("n_species"),
                 F.count_distinct("birdtype").alias("n_birdtypes"))


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image counts per split label and overall, in one grouped pass."""
    j = _manifest(spark, tables_dir).select("img_id").join(_splits(spark, tables_dir), "img_id", "left")
    label = (F.when(F.col("split").isNull(), "missing").when(F.col("split") == 1, "train")
             .when(F.col("split") == 0, "test").otherwise("invalid"))
    r = j.select(label.alias("split_label")).rollup("split_label").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("split_label").alias("_g"))
    return r.select(F.when(F.col("_g") == 1, "all").otherwise(F.col("split_label")).alias("split_label"), "n")


def annotation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotations.annotate(_manifest(spark, tables_dir), _splits(spark, tables_dir))


def annotation_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the annotation table as CSV with header and read it back."""
    out = (out_dir or fresh_dir(spark, "annotations")).rstrip("/")
    ann = annotation_table(spark, tables_dir)
    csv_io.write_csv(ann, out)
    return csv_io.read_csv(spark, out, ann.schema)


def factorize_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species codes in order of first appearance among training images."""
    ann = annotation_table(spark, tables_dir).where(F.col("split") == 1)
    return annotations.factorize(ann, "species", "img_id").select("code", "species", "first_img_id")


def dictionary_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species code and decoded name for every image, via the training dictionary."""
    dictionary = factorize_species(spark, tables_dir)
    ann = annotation_table(spark, tables_dir).select("img_id", "species")
    return annotations.decode_codes(ann, dictionary, "species").select("img_id", "code", "name")


def _annotated_files(spark, d, how: str) -> DataFrame:
    ann = annotation_table(spark, d).withColumn("path", F.concat(F.lit(IMAGE_ROOT), F.col("img_filename")))
    return ann.join(_files(spark, d).select("path", "content"), "path", how)


def labelled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each annotated image with its decoded pixels, label and file status."""
    j = _annotated_files(spark, tables_dir, "left")
    dec = j.withColumn("_d", F.when(F.col("content").isNotNull(), decode_column("content")))
    status = F.when(F.col("content").isNull(), "missing").when(F.col("_d.ok"), "ok").otherwise("corrupt")
    ok = F.col("_d.ok") & F.col("content").isNotNull()
    train = F.when(F.col("split").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("split") == 1)
    return dec.select("img_id", "species", "birdtype", train.alias("train"), status.alias("status"),
                      *[F.when(ok, F.col(f"_d.{c}")).alias(c) for c in ("height", "width", "data")])


def image_partitioned_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write image bytes into split/class folders, keeping base names; return what was written."""
    out = (out_dir or fresh_dir(spark, "image-export")).rstrip("/")
    j = _annotated_files(spark, tables_dir, "inner")
    rows = j.select("img_id",
                    F.when(F.col("split") == 1, "train").otherwise("test").alias("split_dir"),
                    F.when(F.col("birdtype") == 0, "waterbird").otherwise("landbird").alias("class_dir"),
                    paths.base_name("img_filename").alias("name"), "content")
    rows.write.mode("errorifexists").partitionBy("split_dir", "class_dir").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select("img_id", "split_dir", "class_dir", "name", "content")


# ---------------------------------------------------------------- pixels

def image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every image file to RGB; undecodable files are reported, not fatal."""
    return scan_files(_files(spark, tables_dir))


def image_to_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel-first float tensors of decodable images and their byte round trip."""
    return images.to_tensor(_decoded(spark, tables_dir)).select("path", "shape", "tensor", "roundtrip")


def grid_segments(spark: SparkSession, tables_dir: str, cell: int = 4) -> DataFrame:
    """4 x 4 pixel grid segment of every pixel of every decodable image."""
    d = _decoded(spark, tables_dir)
    h, w = F.col("height"), F.col("width")
    return d.select("path", "height", "width", images.grid_segments(h, w, cell).alias("segments"),
                    (F.ceil(h / cell) * F.ceil(w / cell)).cast("int").alias("n_segments"))


def image_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick-shift superpixels of every decodable image."""
    q = images.quickshift_segments(_decoded(spark, tables_dir))
    return q.select("path", "height", "width", "segments", "n_segments")


def image_resize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable image resized to 224 x 224 (bilinear, aspect ignored)."""
    return images.resize_images(_decoded(spark, tables_dir)).select("path", "height", "width", "data")


def image_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short side to 256, centre crop 224, ImageNet normalisation, channel-first."""
    return images.preprocess_images(_decoded(spark, tables_dir)).select("path", "shape", "tensor")


def score_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logits, probabilities and class of every decodable image."""
    return images.score_images(_decoded(spark, tables_dir), images.BrightPatchClassifier()) \
        .select("path", "logits", "probability", "prediction")


def bird_classifier_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability that each labelled image shows a land bird, by a model of its mean colour trained on the training images.

    Writes ``<out>/colours`` and ``<out>/model``. All images are scored with the model as it was saved. Without
    training images there is no model and no row.
    """
    out = (out_dir or fresh_dir(spark, "bird-classifier")).rstrip("/")
    usable = labelled_images(spark, tables_dir).where((F.col("status") == "ok") & F.col("birdtype").isNotNull())
    images.mean_colours(usable).select("img_id", "birdtype", "train", "colour").write.parquet(f"{out}/colours")
    colours = spark.read.parquet(f"{out}/colours")
    train = colours.where("train")
    if train.isEmpty():
        return spark.createDataFrame([], "img_id long, birdtype int, train boolean, p_land double, prediction int")
    training.fit_logistic(train, "colour", "birdtype", 0.001, f"{out}/model")
    scored = training.score_logistic(colours, f"{out}/model", "colour", "p_land")
    return scored.select("img_id", "birdtype", "train", "p_land", F.when(F.col("p_land") > 0.5, 1).otherwise(0).alias("prediction"))


def image_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrated-gradients map of every decodable image for its predicted class, from black and from a mean colour."""
    baselines = {**images.BLACK, "mean_colour": tuple(IMAGENET_MEAN)}
    found = images.image_integrated_gradients(_decoded(spark, tables_dir), images.BrightPatchClassifier(), baselines)
    return found.select("path", "baseline", "class", F.col("attribution_map").alias("map"), "total", "logit_gain")


def segmented_images(spark: SparkSession, tables_dir: str, cell: int = 4) -> DataFrame:
    """Decodable images with their grid segments: one decode, segments as an expression."""
    return _decoded(spark, tables_dir).withColumn(
        "segments", images.grid_segments(F.col("height"), F.col("width"), cell))


def image_neighbourhood(spark: SparkSession, tables_dir: str, num_samples: int = 500) -> DataFrame:
    """Five hundred segment-masking variants per image with proximity weights."""
    return surrogate.image_neighbourhood(grid_segments(spark, tables_dir), "path", "n_segments",
                                         num_samples, SEED).withColumnRenamed("id", "path")


def lime_image(spark: SparkSession, tables_dir: str, num_samples: int = 500) -> DataFrame:
    """Segment weights for the two most probable classes of every image."""
    seg = segmented_images(spark, tables_dir)
    return surrogate.lime_image(seg, images.BrightPatchClassifier(), "path", num_samples, 2, 0, SEED) \
        .withColumnRenamed("id", "path")


def explanation_mask(spark: SparkSession, tables_dir: str, num_samples: int = 500) -> DataFrame:
    """Pixel mask of the ten most influential segments for each image's predicted class.

    Each image is decoded once and explained, fitted and masked in its own
    task; only (path, prediction, mask) leaves it.
    """
    out = surrogate.lime_image_masks(segmented_images(spark, tables_dir), images.BrightPatchClassifier(),
                                     "path", num_samples, 10, 0, SEED)
    return out.select(F.col("id").alias("path"), "prediction", "mask")


def image_explain_job(spark: SparkSession, tables_dir: str, num_samples: int = 500) -> DataFrame:
    """Score labelled images, pick one right and one wrong example per class, and
    explain them with integrated gradients and LIME.

    The pick carries the pixels of its winners, so every image is decoded and scored
    once and only the picked ones, at most four, are explained.

    Output rows: img_id, birdtype, prediction, correct, method (``ig`` with
    per-pixel ``feature`` = pixel index, or ``lime`` with segment ids),
    class, feature, weight.
    """
    clf = images.BrightPatchClassifier()
    lab = labelled_images(spark, tables_dir).where((F.col("status") == "ok") & F.col("birdtype").isNotNull())
    scored = images.score_images(lab, clf).withColumn("correct", F.col("prediction") == F.col("birdtype"))
    picks = selection.random_pick_per_group(scored, ["birdtype", "correct"], "img_id", SEED,
                                            ["prediction", "height", "width", "data"])
    folder = fresh_dir(spark, "explained-images")
    picks.write.parquet(f"{folder}/picks")
    chosen = spark.read.parquet(f"{folder}/picks").withColumn(
        "segments", images.grid_segments(F.col("height"), F.col("width"), 4))
    ig = images.image_integrated_gradients(chosen, clf).select(
        "img_id", "birdtype", "prediction", "correct", F.lit("ig").alias("method"),
        "class", F.posexplode("attribution_map").alias("feature", "weight"))
    lime = surrogate.lime_image(chosen, clf, "img_id", num_samples, 2, 0, SEED)
    lime = lime.join(chosen.select(F.col("img_id").alias("id"), "birdtype", "prediction", "correct"), "id") \
        .select(F.col("id").alias("img_id"), "birdtype", "prediction", "correct", F.lit("lime").alias("method"),
                "class", F.col("feature").cast("int").alias("feature"), "weight")
    return ig.unionByName(lime)


def annotation_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest image with its split flag (NULL when the split list lacks it)."""
    return _manifest(spark, tables_dir).join(_splits(spark, tables_dir).select("img_id", "split"),
                                             "img_id", "left")


def subset_filter(spark: SparkSession, tables_dir: str, train_value: int = 1) -> DataFrame:
    """The annotated images of one split (training by default)."""
    return annotation_table(spark, tables_dir).where(F.col("split") == train_value)
