"""Named input tables: one Parquet file (or folder) per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEIZURE_FEATURES = [f"x{i}" for i in range(1, 179)]

# The 21 low-level and 7 derived-mass columns of the collision table, in table order.
COLLIDER_FEATURES = [
    "lepton_pt", "lepton_eta", "lepton_phi", "missing_energy", "missing_energy_phi",
    "jet1_pt", "jet1_eta", "jet1_phi", "jet1_btag",
    "jet2_pt", "jet2_eta", "jet2_phi", "jet2_btag",
    "jet3_pt", "jet3_eta", "jet3_phi", "jet3_btag",
    "jet4_pt", "jet4_eta", "jet4_phi", "jet4_btag",
    "m_jj", "m_jjj", "m_lv", "m_jlv", "m_bb", "m_wbb", "m_wwbb",
]
COLLIDER_MASSES = COLLIDER_FEATURES[-7:]

# Size of the URL feature space (largest possible 1-based feature index).
URL_FEATURE_SPACE = 3_231_961

# Size of the bag-of-words vocabulary (word ids 1..20000).
VOCABULARY_SIZE = 20_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
