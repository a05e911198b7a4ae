import datetime as dt
import hashlib
from hashvault.jobs.scripts import run_verify
from hashvault.plans.store import VaultStore

from fixtures import sources


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_verification_lists_the_satellite(spark, small_dir):
    listing = run_verify(spark, small_dir).reports["satellite"]
    customers = spark.read.parquet(f"{small_dir}/raw_customers.parquet").where("CUSTOMER_ID IS NOT NULL")
    assert listing.columns[:3] == ["HK_H_CUSTOMERS", "HASHDIFF", "FIRST_NAME"]
    assert listing.select("HK_H_CUSTOMERS").distinct().count() == customers.select("CUSTOMER_ID").distinct().count()
