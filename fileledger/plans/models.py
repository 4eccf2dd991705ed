"""Learned and heuristic models over the ledger: escalation risk, volume
forecasts, login anomaly scores and payload shape clusters.

All features are built with DataFrame expressions and aggregated per key
before any model sees them; the escalation model is a Spark ML pipeline
trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileledger.functions.payload import is_record, payload_lines
from fileledger.functions.text import email_norm, epoch_micros, utf8_length
from fileledger.operators.credentials import match_credentials
from fileledger.operators.dedup import one_per_key
from fileledger.operators.sweeps import interval_events, open_counts
from fileledger.plans.api_log import token_session_usage
from fileledger.plans.base import ledger_job

DEFAULT_CUTOFF = "2026-03-01"
SMOOTHING = 20.0


def _rate(train: DataFrame, key: str, prior: F.Column, name: str) -> DataFrame:
    """Smoothed escalation rate per value of ``key`` on the training rows."""
    return train.groupBy(key).agg(
        ((F.sum(F.col("label")) + F.lit(SMOOTHING) * prior)
         / (F.count(F.lit(1)) + F.lit(SMOOTHING))).alias(name))


def escalation_features(files: DataFrame) -> DataFrame:
    """Features known when a file is created: its parties, time, name and payload."""
    lines = payload_lines(F.col("Plaintext"))
    return files.select(
        "OutboundFileKey", "UsKey", "ThemKey", "CreatedAt", "Escalated",
        F.col("Escalated").cast("double").alias("label"),
        F.hour("CreatedAt").cast("double").alias("hour"),
        F.dayofweek("CreatedAt").cast("double").alias("weekday"),
        F.log1p(utf8_length(F.col("Plaintext"))).alias("log_bytes"),
        F.size(F.filter(lines, lambda x: is_record(x, "LIN"))).cast("double").alias("n_lin"),
        F.coalesce(F.col("Ciphered").cast("double"), F.lit(0.0)).alias("ciphered"),
        F.coalesce(F.col("Debug").cast("double"), F.lit(0.0)).alias("debug"),
        F.coalesce(F.col("Filename").rlike("(?i)copy").cast("double"), F.lit(0.0)).alias("copy_name"),
    )


# Partner history carries most of the signal; payload size and shape add a little.
FEATURES = ["partner_rate", "partner_rate_raw", "partner_log_files", "log_bytes", "n_lin",
            "ciphered"]


def _with_rates(rows: DataFrame, partner_rates: DataFrame, prior: F.Column) -> DataFrame:
    return rows.join(partner_rates, on="ThemKey", how="left").withColumn(
        "partner_rate", F.coalesce("partner_rate", prior)).withColumn(
        "partner_rate_raw", F.coalesce("partner_rate_raw", prior)).withColumn(
        "partner_log_files", F.coalesce("partner_log_files", F.lit(0.0)))


def train_escalation_model(ledger, cutoff: str = DEFAULT_CUTOFF):
    """Fits the escalation model on files created before ``cutoff``.

    Returns (fitted pipeline, partner rates, prior, recent files): the pieces
    needed to score new files, and those to score.
    """
    sent = ledger.outbound_files.where(
        F.col("Attempt1At").isNotNull() | F.col("Attempt2At").isNotNull()
        | F.col("Attempt3At").isNotNull())
    rows = one_per_key(escalation_features(sent), "OutboundFileKey")
    moment = F.lit(cutoff).cast("timestamp_ntz")
    train = rows.where(F.col("CreatedAt") < moment)
    prior = train.agg(F.avg("label")).scalar()
    partner_rates = _rate(train, "ThemKey", prior, "partner_rate").join(
        train.groupBy("ThemKey").agg(F.avg("label").alias("partner_rate_raw"),
                                     F.log1p(F.count(F.lit(1))).alias("partner_log_files")),
        on="ThemKey")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ])
    # The optimiser passes over the training rows once per iteration, so they are
    # kept in memory (spilling to disk) for the fit and released after it.
    training = _with_rates(train, partner_rates, prior).persist(StorageLevel.MEMORY_AND_DISK)
    model = pipeline.fit(training)
    training.unpersist()
    return model, partner_rates, prior, rows.where(F.col("CreatedAt") >= moment)


@ledger_job
def escalation_model(ledger, cutoff: str = DEFAULT_CUTOFF, model_path: str | None = None) -> DataFrame:
    """Escalation risk of files created on or after ``cutoff``, learned from the
    files before it; the fitted pipeline is saved to ``model_path`` if given."""
    model, partner_rates, prior, recent = train_escalation_model(ledger, cutoff)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(_with_rates(recent, partner_rates, prior))
    return scored.select("OutboundFileKey",
                         F.get(vector_to_array(F.col("probability")), 1).alias("score"),
                         "Escalated")


def load_escalation_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


@ledger_job
def partner_volume_forecast(ledger, horizon_days: int = 28, half_life_weeks: float = 8) -> DataFrame:
    """Each partner's daily inbound volume for the next ``horizon_days`` days.

    The forecast for a day is the partner's weighted mean count on the same
    weekday since its first file (days without files count as zero). A week's
    weight halves every ``half_life_weeks``, so the whole history counts and
    recent volume counts most.
    """
    files = one_per_key(ledger.inbound_files.select("InboundFileKey", "ThemKey", "ReceivedAt"),
                        "InboundFileKey").where(F.col("ThemKey").isNotNull())
    daily = files.groupBy("ThemKey", F.to_date("ReceivedAt").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"))
    last_day = daily.agg(F.max("day")).scalar()
    partners = daily.groupBy("ThemKey").agg(F.min("day").alias("first_day"))
    history = partners.select("ThemKey", F.explode(F.sequence("first_day", last_day)).alias("day")) \
        .join(daily, on=["ThemKey", "day"], how="left")
    weeks_ago = F.floor(F.date_diff(last_day, F.col("day")) / 7)
    weight = F.pow(F.lit(0.5), weeks_ago / F.lit(half_life_weeks))
    profile = history.groupBy("ThemKey", F.dayofweek("day").alias("weekday")).agg(
        (F.sum(weight * F.coalesce("n_files", F.lit(0))) / F.sum(weight)).alias("forecast_files"))
    future = partners.select("ThemKey", F.explode(F.sequence(
        F.date_add(last_day, 1), F.date_add(last_day, horizon_days))).alias("day")).withColumn(
        "weekday", F.dayofweek("day"))
    return future.join(profile, on=["ThemKey", "weekday"], how="left").select(
        "ThemKey", "day", F.coalesce("forecast_files", F.lit(0.0)).alias("forecast_files"))


@ledger_job
def login_anomaly_scores(ledger, secret: str, burst_minutes: int = 10) -> DataFrame:
    """Scores login attempts and API sessions for unusual behaviour of their account.

    An API session is the use of one token, timed by its first request. Three
    signals, each in [0, 1]: ``hour_rarity`` (how rarely the login name is seen
    at that hour of day, from its own history), ``burst`` (events of the same
    kind and name in the preceding ``burst_minutes`` minutes, saturating at ten)
    and ``failed`` (a failed login; for a session the share of its requests
    outside the token's validity). ``score`` is their mean. Attempts without an
    email are judged together, as one name.
    """
    attempts = match_credentials(ledger.login_attempts, ledger.ledger_users).select(
        F.lit("login").alias("kind"), F.col("attempt_id").cast("string").alias("event_id"), "ts",
        F.coalesce(email_norm(F.col("email")), F.lit("")).alias("email_norm"),
        (~F.col("authenticated")).cast("double").alias("failed"))
    sessions = token_session_usage.on(ledger, secret).select(
        F.lit("session"), F.to_json(F.struct("name", "iat")), "first_ts",
        F.coalesce(email_norm(F.col("name")), F.lit("")), 1 - F.col("n_valid") / F.col("n_requests"))
    events = attempts.union(sessions).withColumns({
        "hour": F.hour("ts"), "t": epoch_micros(F.col("ts")),
        "who": F.concat_ws(" ", "kind", "email_norm")})
    per_hour = events.groupBy("who", "hour").agg(F.count(F.lit(1)).alias("_in_hour"))
    peak = per_hour.groupBy("who").agg(F.max("_in_hour").alias("_peak"))
    width = burst_minutes * 60 * 1_000_000
    opened = interval_events(events, "who", F.col("t"), F.col("t") + F.lit(width)) \
        .withColumn("event_id", F.lit(None).cast("string"))
    queries = events.select("who", "t", F.lit(0).alias("delta"), F.lit(True).alias("is_query"), "event_id")
    recent = open_counts(opened.unionByName(queries), "who", "t", "delta", "is_query",
                         bucket_width=3600 * 1_000_000).where("is_query").select(
        "who", "event_id", (F.col("open_count") - 1).alias("recent_events"))
    hour_rarity = F.lit(1.0) - F.col("_in_hour") / F.col("_peak")
    burst = F.least(F.col("recent_events") / 10.0, F.lit(1.0))
    return events.join(per_hour, on=["who", "hour"]).join(peak, on="who").join(
        recent, on=["who", "event_id"]).select(
        "kind", "event_id", "email_norm", "ts", hour_rarity.alias("hour_rarity"),
        F.col("recent_events").cast("long").alias("recent_events"), burst.alias("burst"), "failed",
        ((hour_rarity + burst + F.col("failed")) / 3.0).alias("score"))


@ledger_job
def payload_clusters(ledger, unusual_share: float = 0.01) -> DataFrame:
    """Groups inbound payloads by content shape and flags rare shapes.

    The shape is the document type, the sequence of record tags with runs of
    detail lines collapsed (for example ``HDR NTE LIN+ TRL``), a size class of
    the detail-line count and the line-ending style. Shapes held by less than
    ``unusual_share`` of the files are unusual.
    """
    lines = payload_lines(F.col("Plaintext"))
    tags = F.transform(lines, lambda x: F.regexp_extract(x, "^([A-Z]{3})\\|", 1))
    tags = F.transform(tags, lambda x: F.when(x == "", F.lit("?")).otherwise(x))
    pattern = F.regexp_replace(F.array_join(tags, " "), "(LIN)( LIN)+", "LIN+")
    first = F.get(lines, 0)
    doc = F.when(is_record(first, "HDR"), F.get(F.split(first, "\\|", -1), 1)).otherwise("-")
    n_lin = F.size(F.filter(lines, lambda x: is_record(x, "LIN")))
    size_class = (F.when(n_lin == 0, "none").when(n_lin <= 20, "small")
                  .when(n_lin <= 200, "medium").otherwise("large"))
    ending = F.when(F.col("Plaintext").contains("\r\n"), "crlf").otherwise("lf")
    shaped = one_per_key(ledger.inbound_files.select("InboundFileKey", F.concat_ws(
        " | ", doc, pattern, size_class, ending).alias("shape")), "InboundFileKey")
    total = shaped.agg(F.count(F.lit(1))).scalar()
    sizes = shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("cluster_size"))
    return shaped.join(sizes, on="shape").select(
        "InboundFileKey", F.xxhash64("shape").alias("cluster_id"), "shape", "cluster_size",
        (F.col("cluster_size") < F.lit(unusual_share) * total).alias("is_unusual"))
