"""Commands for queries and reports."""

from __future__ import annotations

import inspect

from paytide.cli.options import Invocation, command
from paytide.cli.streams import STREAM_TABLES
from paytide.plans import reporting
from paytide.queries import discover_queries
from paytide.reports import views


@command()
def list_(job: Invocation) -> None:
    """List the predefined queries and streaming output tables."""
    print("Queries")
    for name, query_fn in discover_queries().items():
        print(f"  {name:<28} {query_fn.__doc__.splitlines()[0]}")
    print("Stream tables")
    for name, (table, _) in STREAM_TABLES.items():
        print(f"  {name:<28} {', '.join(table.columns)}")


@command("name", "--data", "--save", optional=("--day", "--now", "--secret-file"))
def query(job: Invocation) -> None:
    """Run a predefined query on a warehouse or a directory of tables without modifying it."""
    query_fn = job.named(discover_queries())
    parameters = inspect.signature(query_fn).parameters
    kwargs = {
        key: value
        for key in ("day", "now", "secret")
        if (value := getattr(job.args, key))
    }
    for name in kwargs.keys() - parameters.keys():
        raise SystemExit(f"{job.args.name} does not take --{name}")
    if "secret" in parameters and "secret" not in kwargs:
        raise SystemExit(f"{job.args.name} needs --secret-file")
    job.present(query_fn(job.spark, job.args.data, **kwargs))


@command("statement", "--warehouse", "--database-names", "--save")
def sql(job: Invocation) -> None:
    """Run SQL against the warehouse tables and report views."""
    views.register_views(job.warehouse, external=job.args.database_names)
    job.present(job.spark.sql(job.args.statement))


@command("--day", "--warehouse", "--output")
def dashboard(job: Invocation) -> None:
    """Refresh the dashboard tables."""
    reporting.refresh_dashboard(job.warehouse, job.args.output, job.args.day)


@command("--warehouse", "--output")
def analysis(job: Invocation) -> None:
    """Refresh the full-history analysis tables."""
    reporting.refresh_analysis(job.warehouse, job.args.output)
