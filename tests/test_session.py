"""A session without any settings of its own runs jobs that store data."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from larder.plans.accounts import validate_accounts_job
from larder.session import local_session
spark = local_session(cores=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows", validate_accounts_job(spark, sys.argv[1]).count())
"""


def test_plain_local_session_stores_data(sf_small, tmp_path):
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    env |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.getcwd(), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf_small], env=env, capture_output=True, text=True, timeout=300)
    assert "rows " in done.stdout, done.stderr[-2000:]
