"""Queries that process the report requests table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthmart.layers.model import FeedModel
from hearthmart.reports.scope import resolve_scopes
from hearthmart.reports.service import answer_requests
from hearthmart.sources.landed import Landed, read_input


def _run_report(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    requests = read_input(spark, data_dir, "report_requests")
    return answer_requests(FeedModel.from_parquet(spark, data_dir), requests, report)


def request_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access decision and authorized communities for each request."""
    communities = Landed.from_parquet(spark, data_dir).communities
    scopes = resolve_scopes(read_input(spark, data_dir, "report_requests"), communities)
    return scopes.select("request_id", "decision", "community_id")


def report_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly occupancy for each request's communities and date range."""
    return _run_report(spark, data_dir, "occupancy")


def report_moveout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing twelve-month move-out reasons for each request's communities."""
    return _run_report(spark, data_dir, "moveout_reasons")


def report_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident rates for each request's communities and date range."""
    return _run_report(spark, data_dir, "incidents")


def report_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly labor cost per resident-day for each request's communities and date range."""
    return _run_report(spark, data_dir, "labor_cost")


def report_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts, ratings and response rates for each request's communities and date range."""
    return _run_report(spark, data_dir, "reviews")
