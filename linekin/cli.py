"""Command-line interface with one subcommand per job. Reports and rows are printed as JSON lines."""

from __future__ import annotations

import argparse
import json
import logging
import uuid
from argparse import Namespace
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from linekin.errors import ConfigError, DataCheckError
from linekin.operators import browse, sampling
from linekin.operators.evaluation import EvaluationConfig
from linekin.operators.filters import build_filters
from linekin.operators.pretrained import get_pretrained_model
from linekin.operators.requests import DEFAULT_TOP_K
from linekin.operators.reshape import union_with_source
from linekin.operators.search import ANN, HYBRID, QUERY_TYPES
from linekin.operators.search_profiles import facets
from linekin.operators.search_rows import MALFORMED_MODES, QUARANTINE
from linekin.plans import build, chain, embed, ingest, match, serve, sync
from linekin.plans.cell_index import CellIndex
from linekin.plans.index import ExternalVectors, SearchIndex, create_index
from linekin.sources import schemas
from linekin.sources.csv_extract import read_label_file, write_extract
from linekin.sources.csv_parts import Delivery
from linekin.sources.scratch import create_small_dataframe
from linekin.sources.table import Facts
from linekin.sources.warehouse import DEFAULT_BASE_NAME, Warehouse
from linekin.spec import (
    DEDUPE,
    DEFAULT_SPEC,
    FULL,
    RANK,
    TEXT,
    VARIANT,
    VARIANTS,
    load_spec,
)
from linekin.streaming import monitors, tables
from linekin.streaming.runner import read_parquet_stream

Output = DataFrame | Facts | list[Facts]

_LINE_STREAMS = {
    "search-table": tables.stream_lines_to_search_table,
    "dedupe-table": tables.stream_lines_to_dedupe_table,
}
_MONITORS = {
    "change-quality": (monitors.watch_change_quality, schemas.CHANGE_SCHEMA),
    "self-retrieval": (monitors.watch_self_retrieval, schemas.RESPONSE_SCHEMA),
}

log = logging.getLogger("linekin")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 for a failed data check and 2 for an invalid setting or path."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(args.log_level)
    try:
        spec = load_spec(args.config) if args.config else DEFAULT_SPEC
        spark = SparkSession.builder.appName(f"linekin {args.command}").getOrCreate()
        output = args.run(Warehouse(spark, args.warehouse, args.table, spec), args)
        for record in _records(output):
            print(json.dumps(record, ensure_ascii=False, default=str))
    except (AnalysisException, ConfigError, DataCheckError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, DataCheckError) else 2
    reports = [] if isinstance(output, DataFrame) else _records(output)
    return int(
        any(
            report.get("ids_unique") is False or report.get("status") == chain.FAILED
            for report in reports
        )
    )


def _union_parts(warehouse: Warehouse, args: Namespace) -> Output:
    """Union CSV parts, attach labels from a label file and store the extract."""
    spark = warehouse.spark
    delivery = Delivery.of_files(spark, args.parts_path)
    label_file = read_label_file(spark, args.labels_path)
    report = ingest.union_parts(
        warehouse, delivery, label_file, args.expected_parts, args.expected_rows
    )
    if args.csv_path:
        write_extract(
            warehouse.table("extract").read().select(*schemas.LINE_COLUMNS),
            args.csv_path,
        )
    return report


def _ingest(warehouse: Warehouse, args: Namespace) -> Output:
    """Load the CSV extract verbatim into the bronze table."""
    return ingest.ingest_csv(warehouse, args.source_path, args.expected_rows)


def _build_table(warehouse: Warehouse, args: Namespace) -> Output:
    """Clean the bronze data and write the search and quarantine tables."""
    lines = warehouse.bronze.read()
    if args.labels_path:
        ingest.relabel(
            warehouse, lines, read_label_file(warehouse.spark, args.labels_path)
        )
        lines = warehouse.table("relabelled").read().select(*schemas.LINE_COLUMNS)
    return build.build_search_table(warehouse, lines, args.on_malformed)


def _repair_quarantine(warehouse: Warehouse, args: Namespace) -> Output:
    """Repair quarantined lines whose CSV quoting was broken by an inch mark."""
    return build.repair_quarantine(warehouse)


def _build_dedupe(warehouse: Warehouse, args: Namespace) -> Output:
    """Deduplicate the search table to one row per text."""
    return build.build_dedupe_table(warehouse)


def _embed(warehouse: Warehouse, args: Namespace) -> Output:
    """Embed every distinct text, using a pretrained model if given or fitting one on the texts otherwise."""
    if args.model:
        embed.embed_pending(
            warehouse, warehouse.full.read(), get_pretrained_model(args.model)
        )
    else:
        embed.fit_and_embed(warehouse, warehouse.full.read())
    return warehouse.vectors.facts()


def _create_index(warehouse: Warehouse, args: Namespace) -> Output:
    """Create or sync the index for the full or deduplicated table."""
    report = create_index(
        warehouse,
        args.variant,
        _read_external_vectors(warehouse, args),
        rebuild=args.rebuild,
    )
    if args.store_keywords:
        report |= SearchIndex(warehouse, args.variant).store_keywords()
    return report | _sync_cells(warehouse, args.variant, create=args.store_cells)


def _run(warehouse: Warehouse, args: Namespace) -> Output:
    """Ingest, build the search table and create the full index as one resumable job."""
    vectors = _read_external_vectors(warehouse, args)
    log.info("to resume this run after a stop, pass --run-id %s", args.run_id)
    results = chain.csv_to_index(
        warehouse,
        args.source_path,
        args.expected_rows,
        vectors,
        args.run_id,
        args.stop_after,
    )
    return [result._asdict() for result in results]


def _merge_changes(warehouse: Warehouse, args: Namespace) -> Output:
    """Merge a Parquet change feed into the search table and the deduplicated table."""
    return sync.merge_feed_into_tables(
        warehouse, _read_parquet(warehouse, args.changes_path, schemas.CHANGE_SCHEMA)
    )


def _sync_index(warehouse: Warehouse, args: Namespace) -> Output:
    """Merge a Parquet change feed directly into the full index."""
    feed = _read_parquet(warehouse, args.changes_path, schemas.CHANGE_SCHEMA)
    return SearchIndex(warehouse, FULL).apply_feed(
        feed, _read_external_vectors(warehouse, args)
    ) | _sync_cells(warehouse, FULL)


def _stream(warehouse: Warehouse, args: Namespace) -> Output:
    """Process the files that have arrived in a folder since the last run."""
    spark = warehouse.spark
    if args.target == "bronze":
        table = tables.stream_folder_to_bronze(warehouse, args.source_path)
    elif args.target == "index":
        feed = read_parquet_stream(spark, args.source_path, schemas.CHANGE_SCHEMA)
        table = tables.stream_changes_to_index(
            warehouse, feed, _read_external_vectors(warehouse, args)
        )
        _sync_cells(warehouse, FULL)
    elif args.target in _MONITORS:
        run_monitor, schema = _MONITORS[args.target]
        table = run_monitor(
            warehouse,
            read_parquet_stream(spark, args.source_path, schema),
            args.lateness,
        )
    else:
        table = _LINE_STREAMS[args.target](
            warehouse, read_parquet_stream(spark, args.source_path, schemas.LINE_SCHEMA)
        )
    return {"table": table.path, **table.facts()}


def _compact(warehouse: Warehouse, args: Namespace) -> Output:
    """Compact a table's appends and upserts into one set of files."""
    return {"version": warehouse.table(*args.suffix).compact().number}


def _evaluate(warehouse: Warehouse, args: Namespace) -> Output:
    """Measure precision and recall of an index against the ground-truth clusters."""
    population = sampling.MULTI_VSN if args.multi_vsn_only else sampling.MULTI_TEXT
    run_grid = (args.variant,), (args.query_type,)
    return serve.evaluate_index(
        warehouse,
        EvaluationConfig(
            *run_grid, population, args.sample_size, args.k, args.distinct_texts
        ),
    )


def _search(warehouse: Warehouse, args: Namespace) -> Output:
    """Search an index with one text query. Vectors are used if they were generated by the embed command."""
    filter_values = defaultdict(list)
    for name, _, value in (condition.partition("=") for condition in args.filter):
        filter_values[name].append(value)
    filters = build_filters(filter_values, warehouse.spec)
    request = (
        1,
        args.text,
        None,
        args.k,
        args.query_type,
        args.variant,
        filters,
        args.cluster,
    )
    requests = create_small_dataframe(
        warehouse.spark, [request], schemas.SEARCH_REQUEST_SCHEMA
    )
    is_vector_only = args.query_type == ANN or args.approximate
    if (
        is_vector_only
        and not SearchIndex(warehouse, args.variant).table.version().facts["model"]
    ):
        raise ConfigError(
            "the model behind this index is not stored here; use answer with ready-made vectors"
        )
    requests = serve.embed_requests(warehouse, requests)
    if args.approximate:
        search_effort = (
            CellIndex(warehouse, args.variant).members.facts().get("measured_effort")
        )
        hits = serve.answer_approximately(warehouse, requests, search_effort)
    else:
        hits = serve.answer_requests(
            warehouse, requests, show=warehouse.spec.cleaned_fields
        )
    return hits.drop("request_id").orderBy(RANK)


def _answer_requests(warehouse: Warehouse, args: Namespace) -> Output:
    """Run the search requests in a Parquet table and write the results to the answers table."""
    requests = _read_parquet(
        warehouse, args.requests_path, schemas.SEARCH_REQUEST_SCHEMA
    )
    run_search = (
        serve.answer_approximately if args.approximate else serve.answer_requests
    )
    answers_table = warehouse.table("answers")
    answers_table.overwrite(
        run_search(warehouse, serve.embed_requests(warehouse, requests))
    )
    return {"table": answers_table.path, **warehouse.table("rejected_requests").facts()}


def _build_master(warehouse: Warehouse, args: Namespace) -> Output:
    """Write the normalised catalogue, one record per entity, from the bronze table."""
    table = match.build_product_master(warehouse, warehouse.bronze.read())
    return {"table": table.path, "entities": table.read().count()}


def _resolve_entities(warehouse: Warehouse, args: Namespace) -> Output:
    """Run entity resolution on the search table and store the line-to-entity mapping."""
    entities = match.resolve(warehouse, warehouse.full.read())
    return entities.agg(
        count("*").alias("products"), count_distinct("entity_text").alias("entities")
    )


def _samples(warehouse: Warehouse, args: Namespace) -> Output:
    """Show a random sample of products that have a retrievable match in the same cluster."""
    population = sampling.MULTI_VSN if args.multi_vsn_only else sampling.MULTI_TEXT
    catalogue = union_with_source({DEDUPE: warehouse.dedupe.read()}, VARIANT)
    return sampling.draw_sample(
        catalogue, args.size, warehouse.spec, [population], draw_by=TEXT
    ).orderBy("sample_no")


def _lookup(warehouse: Warehouse, args: Namespace) -> Output:
    """Find products by partial style or vendor name."""
    request_row = (1, args.style, args.vendor, args.max_rows)
    request = create_small_dataframe(
        warehouse.spark, [request_row], schemas.LOOKUP_REQUEST_SCHEMA
    )
    return (
        browse.look_up_products(request, warehouse.dedupe.read(), warehouse.spec)
        .drop("lookup_id")
        .orderBy(RANK)
    )


def _facets(warehouse: Warehouse, args: Namespace) -> Output:
    """List the available values for each filter field."""
    return facets(warehouse.full.read(), warehouse.spec).orderBy(
        "field_name", "value_rank"
    )


def _browse(warehouse: Warehouse, args: Namespace) -> Output:
    """Show one page of a stored table."""
    return serve.browse_table(warehouse, args.name, args.offset, args.limit).orderBy(
        "row_position"
    )


def _read_external_vectors(
    warehouse: Warehouse, args: Namespace
) -> ExternalVectors | None:
    if not args.vectors_path:
        return None
    return ExternalVectors(
        warehouse.spark.read.parquet(args.vectors_path), args.vectors_model
    )


def _sync_cells(warehouse: Warehouse, variant: str, create: bool = False) -> Facts:
    cell_index = CellIndex(warehouse, variant)
    return (
        {"cells": cell_index.create_or_sync()["cells"]}
        if create or cell_index.members.exists()
        else {}
    )


def _read_parquet(warehouse: Warehouse, path: str, schema: str) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


def _records(output: Output) -> Iterable[Facts]:
    if isinstance(output, DataFrame):
        return (row.asDict(recursive=True) for row in output.collect())
    return output if isinstance(output, list) else [output]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linekin", description="Find the order lines that mean the same product."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    common_parser, vector_parser, csv_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    common_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    common_parser.add_argument(
        "--table",
        default=DEFAULT_BASE_NAME,
        help="the base name of all tables and indexes",
    )
    common_parser.add_argument("--config", help="a YAML or JSON file of column roles")
    common_parser.add_argument(
        "--log-level",
        default="INFO",
        type=str.upper,
        choices=("DEBUG", "INFO", "WARNING", "ERROR"),
    )
    vector_parser.add_argument(
        "--vectors-path",
        help="Parquet vectors by id, text or change_id; by default from embed",
    )
    vector_parser.add_argument(
        "--vectors-model",
        default=ExternalVectors.name,
        help="a name for the model that made them",
    )
    csv_parser.add_argument(
        "--source-path", required=True, help="a CSV file, folder or glob"
    )
    row_check = csv_parser.add_mutually_exclusive_group(required=True)
    row_check.add_argument(
        "--expected-rows", type=int, help="fail unless exactly this many rows are read"
    )
    row_check.add_argument("--no-row-check", action="store_true")

    def add_command(
        name: str,
        handler: Callable[[Warehouse, Namespace], Output],
        *parent_parsers: argparse.ArgumentParser,
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser, *parent_parsers],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command("union-parts", _union_parts)
    add_argument("--parts-path", required=True, help="a folder or glob of CSV parts")
    add_argument("--labels-path", required=True, help="one CSV file of ids and labels")
    add_argument("--expected-parts", type=int)
    add_argument("--expected-rows", type=int)
    add_argument("--csv-path", help="also write the extract as CSV to this new folder")

    add_command("ingest", _ingest, csv_parser)

    add_argument = add_command("build-table", _build_table)
    add_argument("--on-malformed", choices=MALFORMED_MODES, default=QUARANTINE)
    add_argument(
        "--labels-path",
        help="take the labels from this CSV file; streamed parts have none of their own",
    )

    add_command("repair", _repair_quarantine)
    add_command("build-dedupe", _build_dedupe)
    add_command("embed", _embed)("--model", help="onnx:FOLDER or trigrams:SIZE")

    add_argument = add_command("create-index", _create_index, vector_parser)
    add_argument("--variant", choices=VARIANTS, default=FULL)
    add_argument(
        "--store-keywords",
        action="store_true",
        help="also store postings; later syncs keep them current",
    )
    add_argument(
        "--store-cells",
        action="store_true",
        help="also store the approximate index; likewise kept current",
    )
    add_argument(
        "--rebuild",
        action="store_true",
        help="start afresh, as a change of model requires",
    )

    add_argument = add_command("run", _run, csv_parser, vector_parser)
    add_argument(
        "--run-id", default=uuid.uuid4().hex, help="the id of a stopped run to resume"
    )
    add_argument("--stop-after", choices=chain.TASKS, default=chain.INDEX)

    add_command("merge-changes", _merge_changes)("--changes-path", required=True)
    add_command("sync-index", _sync_index, vector_parser)(
        "--changes-path", required=True
    )
    add_command("compact", _compact)(
        "suffix", nargs="*", help="what follows the base name, such as dedupe_index"
    )

    add_argument = add_command("stream", _stream, vector_parser)
    add_argument("target", choices=("bronze", "index", *_LINE_STREAMS, *_MONITORS))
    add_argument(
        "--source-path",
        required=True,
        help="where CSV parts (for bronze) or Parquet files arrive",
    )
    add_argument(
        "--lateness",
        help="for the monitors: forget event ids after this long, such as '10 days'",
    )

    add_argument = add_command("evaluate", _evaluate)
    add_argument("--variant", choices=VARIANTS, default=FULL)
    add_argument("--query-type", choices=QUERY_TYPES, default=ANN)
    add_argument(
        "--multi-vsn-only",
        action="store_true",
        help="only clusters that exact matching cannot solve",
    )
    add_argument("--sample-size", type=int, default=EvaluationConfig.sample_size)
    add_argument("--k", type=int, default=EvaluationConfig.k)
    add_argument(
        "--distinct-texts",
        action="store_true",
        help="count a text once per list, so precision stays within 1",
    )

    add_argument = add_command("search", _search)
    add_argument("text")
    add_argument("--variant", choices=VARIANTS, default=DEDUPE)
    add_argument("--query-type", choices=(ANN, HYBRID), default=HYBRID)
    add_argument("--k", type=int, default=DEFAULT_TOP_K)
    add_argument(
        "--filter",
        action="append",
        default=[],
        metavar="FIELD=VALUE",
        help="repeat for more values or fields",
    )
    add_argument("--cluster", help="mark the hits that have this label")
    add_argument(
        "--approximate",
        action="store_true",
        help="search by vector in the nearest cells only",
    )

    add_argument = add_command("answer", _answer_requests)
    add_argument("--requests-path", required=True)
    add_argument(
        "--approximate",
        action="store_true",
        help="search by vector in the nearest cells only",
    )

    add_command("build-master", _build_master)
    add_command("resolve", _resolve_entities)
    add_command("facets", _facets)

    add_argument = add_command("samples", _samples)
    add_argument("--size", type=int, default=5)
    add_argument("--multi-vsn-only", action="store_true")

    add_argument = add_command("lookup", _lookup)
    add_argument("--style")
    add_argument("--vendor")
    add_argument("--max-rows", type=int, default=browse.DEFAULT_LOOKUP_ROWS)

    add_argument = add_command("browse", _browse)
    add_argument("name", choices=serve.BROWSABLE_TABLES)
    add_argument("--offset", type=int, default=0)
    add_argument("--limit", type=int, default=browse.DEFAULT_PAGE_ROWS)
    return parser
