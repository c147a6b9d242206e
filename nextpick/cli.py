"""Command-line interface for jobs and queries: ``python -m nextpick <command> --<argument> <value> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType
from typing import get_args, get_origin

from nextpick.plans import (
    campaign,
    campaign_training,
    click_data,
    click_serving,
    click_training,
    collaborative,
    embeddings,
    evaluation,
    ingest,
    regression,
    retrieval,
    upkeep,
    viewing,
)
from nextpick.session import build_session
from nextpick.sources.sinks import log, write_table
from nextpick.streaming import ratings, serving

MODULES = (
    ingest,
    collaborative,
    upkeep,
    viewing,
    retrieval,
    click_data,
    click_training,
    click_serving,
    evaluation,
    campaign,
    campaign_training,
    regression,
    embeddings,
    ratings,
    serving,
)


def iter_commands(modules: Sequence[ModuleType] = MODULES) -> Iterator[Callable]:
    """Yield the public functions defined in ``modules`` that take a ``spark`` parameter."""
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_in_module = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_in_module
                and "spark" in inspect.signature(function).parameters
            ):
                yield function


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or query and an option for each of its parameters."""
    parser = argparse.ArgumentParser(
        prog="nextpick", description="Recommender data work on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in iter_commands(modules):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save-to", help="also write the result as Parquet under this folder"
        )
        subparser.add_argument(
            "--head", type=int, default=0, help="print this many rows of the result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job, save_to, head = (args.pop(name) for name in ("job", "save_to", "head"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    result_df = job(build_session(f"nextpick {job.__name__}"), **args)
    if save_to:
        result_df = write_table(result_df, save_to, job.__name__)
    is_query = "data_dir" in args
    if head or (is_query and not save_to):
        result_df.show(head or 20)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if param_type is bool:
            subparser.add_argument(flag, action="store_true")
            continue
        is_required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            type=(get_args(param_type) or [param_type])[0],
            nargs="+" if get_origin(param_type) is Sequence else None,
            required=is_required,
            default=None if is_required else parameter.default,
            help=None if is_required else "default: %(default)s",
        )
