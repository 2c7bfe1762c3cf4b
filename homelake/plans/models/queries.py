"""Query entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from homelake.operators.clipping import clip_log_outliers
from homelake.plans.linking.queries import sale_cert_match
from homelake.plans.models import hedonic, indices
from homelake.plans.models.clusters import cluster_towns
from homelake.plans.models.imputation import impute_classes
from homelake.plans.models.renovation import estimate_renovation_effect
from homelake.plans.models.valuation import predict_prices
from homelake.plans.silver.lots import clean_parcel_lots
from homelake.plans.silver.queries import clean_certs, clean_sales, multi_lot_sales
from homelake.session import new_scratch_path
from homelake.sources.registers import DEED_RECORDS
from homelake.sources.tables import write_result


def constant_mix_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index that controls for changes in the mix of towns."""
    return indices.fit_constant_mix_index(clean_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index on parcels that were sold more than once."""
    return indices.fit_repeat_sales_index(multi_lot_sales(spark, data_dir))


def renovation_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price growth of parcels whose energy class changed between two sales with that of unchanged ones."""
    return estimate_renovation_effect(
        clean_parcel_lots(DEED_RECORDS.read(spark, data_dir)),
        clean_certs(spark, data_dir),
    )


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's plausible price range after iterative three-sigma clipping converges."""
    ranges = clip_log_outliers(clean_sales(spark, data_dir), "dept", "price_m2")
    return ranges.withColumnsRenamed(
        {name: f"{name}_price_m2" for name in ("min", "max", "mean")}
    )


def hedonic_class_effects(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Fit each energy class's hedonic price factor relative to D, write it to gold and return the stored table."""
    effects = hedonic.fit_class_effects(sale_cert_match(spark, data_dir))
    return write_result(
        effects, f"{gold_dir or new_scratch_path(spark, 'gold')}/hedonic_effects"
    ).read()


def hedonic_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the premium for efficient homes and the discount for inefficient ones per department."""
    return hedonic.fit_effects_by_dept(sale_cert_match(spark, data_dir))


def hedonic_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the premium for efficient homes and the discount for inefficient ones per quarter."""
    return hedonic.fit_effects_by_quarter(
        sale_cert_match(spark, data_dir, keep=["commune"])
    )


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for test-period sales with a model trained on earlier sales."""
    return predict_prices(clean_sales(spark, data_dir), clean_certs(spark, data_dir))


def energy_class_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict energy classes for unrated certificates and for rated ones in the test period."""
    return impute_classes(clean_certs(spark, data_dir, keep=["annee_construction"]))


def commune_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towns into four market segments."""
    return cluster_towns(clean_sales(spark, data_dir), clean_certs(spark, data_dir))
