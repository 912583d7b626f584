"""Broken references are found without joining all child rows with their parents."""

from __future__ import annotations

from merchflow.plans.quality import broken_references
from merchflow.sources.tables import Tables


def test_only_values_without_a_parent_meet_child_rows(spark, small_dir, capsys):
    broken_references(Tables(spark, small_dir)).explain()
    assert "LeftAnti" not in capsys.readouterr().out
