"""Learned models and forecasts over the sale history.

All fitting is done by Spark: MLlib estimators aggregate their statistics
across the cluster (linear and logistic regression, k-means), and small
per-district series are fitted in grouped pandas functions, one task per
district, over already aggregated monthly medians.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.functions.address import KEY, outward_code, recency, with_property_key
from landbook.functions.stats import month_index, month_of, month_text, year_of
from landbook.operators.pairs import consecutive_pairs
from landbook.plans.prices import distinct_sales, standard_sales
from landbook.session import run_dir
from landbook.sources import tables

PROPERTY_TYPES = ["D", "S", "T", "F", "O"]


def first_arrivals(monthly: DataFrame) -> DataFrame:
    """Each monthly transaction id once: its first row by arrival."""
    return monthly.groupBy("transaction_id").agg(
        F.min_by(F.struct(*[c for c in monthly.columns if c != "transaction_id"]), "received_at").alias("r")
    ).select("transaction_id", "r.*")


# -- hedonic price model --------------------------------------------------------


def _hedonic_frame(df: DataFrame) -> DataFrame:
    oc = outward_code("postcode")
    t = month_index(month_of()) - (2018 * 12)
    return df.select(
        "*",
        F.concat_ws("|", oc, F.col("property_type")).alias("oc_type"),
        F.concat_ws("|", F.col("district"), F.col("property_type")).alias("district_type"),
        t.cast("double").alias("t"),
    )


def price_model_hedonic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-price regression on place, type, tenure, new-build and time.

    Place enters as outward code x type and district x type indicators
    (unseen codes fall back to the district term), time as a linear trend in
    months; the model is fitted on 2018-2022 category A sales and applied to
    every added monthly sale.
    """
    cols = ["property_type", "old_new", "duration", "postcode", "district", "date_of_transfer", "price"]
    train = standard_sales(spark, folder, *cols).where(
        year_of().between("2018", "2022") & (F.col("price") >= 10000)
    )
    train = _hedonic_frame(train).withColumn("label", F.log("price"))
    cats = ["oc_type", "district_type", "old_new", "duration"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats]))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["t"], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=0.001, elasticNetParam=0.0))
    model = Pipeline(stages=stages).fit(train)
    monthly = first_arrivals(tables.pp_monthly(spark, folder).where(F.col("record_status") == "A"))
    scored = model.transform(_hedonic_frame(monthly))
    return scored.select("transaction_id", F.exp("prediction").alias("predicted_price"))


# -- property type from address text --------------------------------------------


def _address_tokens(df: DataFrame) -> DataFrame:
    def tagged(col: str, tag: str) -> F.Column:
        return F.transform(
            F.filter(F.split(F.col(col), " "), lambda w: w != ""), lambda w: F.concat(F.lit(tag), w)
        )

    flags = F.array(
        F.concat(F.lit("oc:"), F.col("outcode")),
        F.when(F.col("saon") == "", F.lit("saon:none")).otherwise(F.lit("saon:some")),
        F.when(F.col("paon").rlike("^[0-9]+[A-Z]?$"), F.lit("paon:number")).otherwise(F.lit("paon:name")),
    )
    return df.withColumn(
        "tokens",
        F.concat(tagged("paon", "p:"), tagged("saon", "s:"), tagged("street", "st:"), tagged("locality", "l:"), flags),
    )


def typed_addresses(sales: DataFrame) -> DataFrame:
    """Each address key and property type once: its number of distinct sales and the latest of them."""
    sales = distinct_sales(with_property_key(sales), *KEY, "date_of_transfer", "property_type")
    return sales.groupBy(*KEY, "property_type").agg(
        F.count(F.lit(1)).cast("double").alias("n_sales"), F.max(recency()).alias("latest")
    )


def property_type_from_address_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict property type from the address of each monthly sale.

    An address key seen in the history takes the type of its latest
    historical sale; other addresses are classified by a multinomial
    logistic regression over hashed address words and the outward code.
    All sales of an address have the same words, so they are learned
    from together, weighted by their number.
    """
    root = run_dir(spark, "property_type_from_address")
    typed_addresses(tables.price_paid(spark, folder)).write.parquet(f"{root}/addresses")
    hist = spark.read.parquet(f"{root}/addresses")
    known = hist.groupBy(*KEY).agg(F.max_by("property_type", "latest").alias("known_type"))
    labels = F.array(*[F.lit(t) for t in PROPERTY_TYPES])
    train = _address_tokens(hist).withColumn("label", F.array_position(labels, F.col("property_type")) - 1)
    train = train.where(F.col("label") >= 0).withColumn("label", F.col("label").cast("double"))
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16),
            LogisticRegression(family="multinomial", maxIter=60, regParam=0.001, weightCol="n_sales"),
        ]
    )
    model = pipe.fit(train)
    monthly = with_property_key(first_arrivals(tables.pp_monthly(spark, folder)))
    scored = model.transform(_address_tokens(monthly)).join(known, KEY, "left")
    guess = labels[F.col("prediction").cast("int")]
    return scored.select("transaction_id", F.coalesce("known_type", guess).alias("predicted_type"))


# -- market segments -------------------------------------------------------------------


def outcode_price_clusters_job(spark: SparkSession, folder: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster outward codes by price level, growth and property mix.

    Features per code: log median price over 2018-2022, log growth of the
    median from 2008-2012 to 2018-2022, and the share of each property type;
    standardised, then k-means.
    """
    sales = standard_sales(
        spark, folder, "postcode", "date_of_transfer", "property_type", "price"
    ).withColumn("outcode", outward_code("postcode")).where(
        F.length("outcode") >= 2
    )
    y = year_of()
    g = sales.groupBy("outcode").agg(
        F.percentile_approx(F.when(y.between("2018", "2022"), F.col("price")), 0.5, 10000).alias("recent"),
        F.percentile_approx(F.when(y.between("2008", "2012"), F.col("price")), 0.5, 10000).alias("earlier"),
        F.count(F.lit(1)).alias("n_sales"),
        *[F.avg((F.col("property_type") == t).cast("double")).alias(f"share_{t}") for t in PROPERTY_TYPES],
        F.percentile_approx("price", 0.5, 10000).alias("all_median"),
    )
    level = F.log(F.coalesce("recent", "all_median"))
    growth = F.coalesce(F.log(F.col("recent") / F.col("earlier")), F.lit(0.0))
    feats = g.select(
        "outcode",
        "n_sales",
        level.alias("log_median_price"),
        growth.alias("log_growth"),
        *[f"share_{t}" for t in PROPERTY_TYPES],
    )
    cols = ["log_median_price", "log_growth", *[f"share_{t}" for t in PROPERTY_TYPES]]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipe.fit(feats)
    return model.transform(feats).select("outcode", F.col("cluster").cast("int"), "n_sales", *cols)


# -- district price forecasts ----------------------------------------------------------

FORECAST_SCHEMA = "district string, m int, horizon int, forecast_median double, lower double, upper double"
FORECAST_HORIZON = 12
# Months after which an observation counts half as much for the trend.
HALF_LIFE = 24


def _forecast_district(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("m")
    last = int(pdf["m"].max())
    x = pdf["m"].to_numpy(dtype=float)
    y = np.log(pdf["median_price"].to_numpy(dtype=float))
    w = np.sqrt(pdf["n"].to_numpy(dtype=float) * 0.5 ** ((last - x) / HALF_LIFE))
    if len(x) >= 2 and np.ptp(x) > 0:
        slope, intercept = np.polyfit(x - last, y, 1, w=w)
        resid = y - (intercept + slope * (x - last))
        spread = float(np.sqrt(np.average(resid**2, weights=w**2)))
    else:
        slope, intercept, spread = 0.0, float(np.average(y, weights=w)), 0.0
    steps = np.arange(1, FORECAST_HORIZON + 1)
    centre = intercept + slope * steps
    return pd.DataFrame(
        {
            "district": pdf["district"].iloc[0],
            "m": last + steps,
            "horizon": steps.astype("int32"),
            "forecast_median": np.exp(centre),
            "lower": np.exp(centre - 1.96 * spread),
            "upper": np.exp(centre + 1.96 * spread),
        }
    )


def price_forecast_by_district_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve monthly median-price forecasts per district.

    Exact monthly medians per district are computed by Spark; each district's
    last five years of medians are fitted with a weighted log-linear trend
    in a grouped pandas function and extended twelve months past the
    district's last month, with a 95% band from the fit residuals.
    """
    from landbook.plans.prices import median_price_by_district_month

    med = median_price_by_district_month(standard_sales(spark, folder, "district", "date_of_transfer", "price"))
    series = med.select("district", month_index(F.col("month")).alias("m"), F.col("n_sales").alias("n"), "median_price")
    out = series.groupBy("district").applyInPandas(_forecast_district, FORECAST_SCHEMA)
    return out.select(
        "district", month_text(F.col("m")).alias("month"), "horizon", "forecast_median", "lower", "upper"
    )


# -- sale anomaly scores ---------------------------------------------------------------


def _log_price(price: str) -> Column:
    return F.log(F.greatest(F.col(price), F.lit(1)))


def sale_anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Robust anomaly score of every distinct sale.

    Two robust z-scores: the log price against its outward code, type and
    year (median and median absolute deviation from quantile sketches), and
    the log change from the property's previous sale against the median
    change of the district over the same years.  The score is the larger.

    Each sale is written down once with the one before it.  The medians have
    one row for each place and year, so they are sent to the sales.
    """
    cols = ["district", "property_type", "price"]
    sales = with_property_key(tables.price_paid(spark, folder))
    order = ["date_of_transfer", "transaction_id"]
    paired = consecutive_pairs(sales, KEY, order, cols, with_first=True, drop_copies=True)
    root = run_dir(spark, "sale_anomaly_scores")
    paired.select(
        "transaction_id", "outcode", *cols, year_of().alias("year"), "prev_price",
        year_of("prev_date_of_transfer").alias("prev_year"), F.col("prev_transaction_id").isNotNull().alias("resold"),
    ).write.parquet(f"{root}/sales")
    change = F.when(F.col("resold"), _log_price("price") - _log_price("prev_price"))
    sales = spark.read.parquet(f"{root}/sales").withColumns({"lp": _log_price("price"), "change": change})

    grp, span = ["outcode", "property_type", "year"], ["district", "prev_year", "year"]
    med = sales.groupBy(*grp).agg(F.percentile_approx("lp", 0.5, 1000).alias("med"))
    typical = sales.where("resold").groupBy(*span).agg(F.percentile_approx("change", 0.5, 1000).alias("typ"))
    sales = sales.join(F.broadcast(med), grp).join(F.broadcast(typical), span, "left").withColumns(
        {"dev": F.col("lp") - F.col("med"), "resid": F.col("change") - F.col("typ")}
    )
    mad = sales.groupBy(*grp).agg(F.percentile_approx(F.abs("dev"), 0.5, 1000).alias("mad"))
    spread = sales.where("resid is not null").groupBy("district").agg(
        F.percentile_approx(F.abs("resid"), 0.5, 1000).alias("rmad")
    )
    scored = sales.join(F.broadcast(mad), grp).join(F.broadcast(spread), "district", "left").withColumns(
        {
            "local_z": F.col("dev") / (F.col("mad") * 1.4826 + F.lit(0.05)),
            "repeat_z": F.col("resid") / (F.col("rmad") * 1.4826 + F.lit(0.05)),
        }
    )
    return scored.select(
        "transaction_id",
        "district",
        "outcode",
        "property_type",
        "price",
        "local_z",
        "repeat_z",
        F.greatest(F.abs("local_z"), F.coalesce(F.abs("repeat_z"), F.lit(0.0))).alias("score"),
    )
