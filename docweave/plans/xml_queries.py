"""Jobs over XML uploads (``raw_docs`` rows with an ``.xml`` path) in a folder.

XML uploads are parsed once per session and folder into the element table
(:mod:`docweave.sources.xml_nodes`), written to the checkpoint folder, and
shared by every job that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import ocel_xml, xml_tables
from docweave.session import input_state, materialize, prepare
from docweave.sources import documents
from docweave.sources.xml_nodes import xml_nodes

_NODE_CACHE: dict[tuple[str, str, str], DataFrame] = {}


def element_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Element table of the XML-format uploads of a folder, materialized once per session."""
    key = (spark.sparkContext.applicationId, folder, input_state(spark, folder))
    if key not in _NODE_CACHE:
        prepare(spark)
        docs = documents.of_format(documents.read_uploads(spark, folder), "xml")
        _NODE_CACHE[key] = materialize(xml_nodes(docs))
    return _NODE_CACHE[key]


def xml_scan(spark: SparkSession, folder: str) -> DataFrame:
    return xml_tables.scan_report(element_nodes(spark, folder))


def xml_node_ids(spark: SparkSession, folder: str) -> DataFrame:
    return xml_tables.node_ids(element_nodes(spark, folder))


def xml_table_paths(spark: SparkSession, folder: str) -> DataFrame:
    return xml_tables.table_paths(element_nodes(spark, folder))


def xml_table_names(spark: SparkSession, folder: str) -> DataFrame:
    nodes = element_nodes(spark, folder)
    return xml_tables.table_set(nodes).select("path", "table_name")


def xml_parent_keys(spark: SparkSession, folder: str) -> DataFrame:
    nodes = element_nodes(spark, folder)
    return xml_tables.parent_keys(nodes, xml_tables.table_set(nodes))


def xml_deep_text(spark: SparkSession, folder: str) -> DataFrame:
    nodes = element_nodes(spark, folder)
    return xml_tables.deep_text(nodes, xml_tables.table_set(nodes))


def xml_rows(spark: SparkSession, folder: str) -> DataFrame:
    nodes = element_nodes(spark, folder)
    return xml_tables.cells(nodes, xml_tables.table_set(nodes), as_read=True).drop("cpos")


def xml_schema(spark: SparkSession, folder: str) -> DataFrame:
    nodes = element_nodes(spark, folder)
    return xml_tables.schema(nodes, xml_tables.table_set(nodes))


def xml_table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    nodes = element_nodes(spark, folder)
    return xml_tables.catalog(nodes, xml_tables.table_set(nodes))


def ocel_detect_xml(spark: SparkSession, folder: str) -> DataFrame:
    return xml_tables.is_log_report(element_nodes(spark, folder))


def ocel_xml_events(spark: SparkSession, folder: str) -> DataFrame:
    return ocel_xml.events(element_nodes(spark, folder))


def ocel_xml_objects(spark: SparkSession, folder: str) -> DataFrame:
    return ocel_xml.objects(element_nodes(spark, folder))


def ocel_xml_links(spark: SparkSession, folder: str) -> DataFrame:
    return ocel_xml.links(element_nodes(spark, folder))


def xml_logs(spark: SparkSession, folder: str):
    from docweave.plans.document_queries import LogDocuments, materialized_logs

    def build():
        nodes = element_nodes(spark, folder)
        return LogDocuments(ocel_xml.events(nodes), ocel_xml.objects(nodes), ocel_xml.links(nodes),
                            ocel_xml.declared_types(nodes))
    return materialized_logs(spark, (folder, "xml"), build)


def convert_xml_logs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Convert XML log uploads to the flat and relational layouts; rows per relational table."""
    from docweave.plans import convert

    return convert.convert_log_documents(spark, xml_logs(spark, folder), target, label="raw")
