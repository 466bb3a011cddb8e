"""Test warehouse refreshes end to end: output tables, restarts, validation and the CLI."""

from __future__ import annotations

import json
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hearthmart.feeds import FEEDS, LEADS, UNIT_SNAPSHOTS
from hearthmart.quality import checks, violations
from hearthmart.quality.suite import validate
from hearthmart.sources.landed import Landed, read_communities
from tests import by_hand
from tests.compare import rows


@pytest.fixture(scope="module")
def delivered_dir(mess, tables_of):
    """Return a directory of landed feed tables built from the messy export files."""
    return tables_of(**by_hand.build_landed_tables(mess["export_files"]))


def test_read_communities_rejects_duplicate_ids(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "community_id,state,region\nC1,OR,North\nC1,TX,South\n"
    )
    with pytest.raises(ValueError, match="C1"):
        read_communities(spark, str(tmp_path / "list.csv"))
