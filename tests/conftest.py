import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("txnscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txnscope-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


# Made-up landed file for the tests: every line exercises one reading rule.
EDGE_LINES = [
    "timestamp,sending_address,receiving_address,amount,transaction_type,location_region,ip_prefix,login_frequency,session_duration,purchase_pattern,age_group,risk_score,anomaly",
    "100,s1,A,900.0,sale,Europe,192.0,1,10,focused,established,10.0,low_risk",
    "200,s1,A,50.0,sale,Europe,192.0,1,10,focused,established,30.0,low_risk",
    "300,s2,A,9999.0,transfer,Asia,172.16,2,20,focused,veteran,40.0,low_risk",
    "150,s2,B,700.0,sale,Asia,172.160,2,20,high_value,veteran,,low_risk",
    "150,s3,B,600.0,sale,Africa,10.10,3,30,high_value,veteran,60.0,moderate_risk",
    "400,s3,C,oops,sale,Atlantis,10.0,3,30,focused,established,oops,low_risk",
    "100,s4,C,800.0,sale,europe,10.0,4,40,focused,established,5.0,low_risk",
    ",s4,D,500.0,sale,\\N,10.0,4,40,focused,established,70.0,moderate_risk",
    "500,s5,E,500.0,sale,,10.0,5,50,focused,veteran,15.0,low_risk",
    "600,s5,F,8000.0,Sale,North America,10.0,5,50,focused,veteran,25.0,low_risk",
    "700,s6,G,500.0,sale,South America,10.0,6,60,focused,veteran,35.0",
    "800,s6,H,1.0,purchase,South America,10.0,6,60,focused,veteran,55.0,low_risk,extra",
]


@pytest.fixture()
def edge_lines(spark):
    rows = [("landing/f1.csv", i + 1, line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
