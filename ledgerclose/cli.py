"""Command-line interface: one subcommand per job, with options derived from its signature."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from ledgerclose.functions.selection import SUPPORTED_OPERATORS, Selection, Term
from ledgerclose.jobs import discover_jobs
from ledgerclose.session import build_session
from ledgerclose.sources.formats import FILE_FORMATS, write_options


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = {
            param.name: _get_argument_value(param, args)
            for param in _get_job_parameters(args.job)
        }
        result_df = args.job(build_session(args.master), args.data_dir, **job_kwargs)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.save:
        result_df.write.save(
            args.save, args.save_format, **write_options(args.save_format)
        )
    else:
        result_df.show(args.show, truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "ledgerclose", description="Close a general ledger with Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        for param in _get_job_parameters(job):
            _add_parameter_options(subparser, param)
        general_group = subparser.add_argument_group("general options")
        general_group.add_argument(
            "--master", help="the Spark master, if the launcher names none"
        )
        general_group.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        general_group.add_argument(
            "--save-format", choices=FILE_FORMATS, default="parquet"
        )
        general_group.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


_ARG_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Decimal: amount,
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_parameter_options(parser: ArgumentParser, param: inspect.Parameter) -> None:
    if param.annotation is Selection:
        for name in (param.name, f"exclude_{param.name}"):
            parser.add_argument(
                _to_flag(name),
                action="append",
                nargs="+",
                default=[],
                metavar=("TEST", "VALUE"),
                help=f"may be repeated; TEST is one of {', '.join(SUPPORTED_OPERATORS)}",
            )
    elif is_dataclass(param.annotation):
        for field in fields(param.annotation):
            _add_option(
                parser, field.name, field.type, getattr(param.default, field.name)
            )
    else:
        _add_option(parser, param.name, param.annotation, param.default)


def _add_option(
    parser: ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    value_type = (get_args(annotation) or (annotation,))[0]
    is_sequence = get_origin(annotation) is Sequence
    display_default = " ".join(map(str, default)) if is_sequence else default
    parser.add_argument(
        _to_flag(name),
        type=_ARG_PARSERS.get(value_type, value_type),
        nargs="+" if is_sequence else None,
        default=default,
        metavar=value_type.__name__.upper(),
        help=None if default is None else f"default: {display_default}",
    )


def _get_argument_value(param: inspect.Parameter, args: Namespace) -> Any:
    arg_values = vars(args)
    if param.annotation is Selection:
        include = arg_values[param.name]
        exclude = arg_values[f"exclude_{param.name}"]
        if not include and not exclude:
            return param.default
        return Selection(
            [_parse_term(tokens) for tokens in include],
            [_parse_term(tokens) for tokens in exclude],
        )
    if is_dataclass(param.annotation):
        field_values = {
            field.name: arg_values[field.name] for field in fields(param.annotation)
        }
        return replace(param.default, **field_values)
    return arg_values[param.name]


def _parse_term(tokens: list[str]) -> Term:
    if len(tokens) not in (2, 3):
        raise ValueError(f"Expected a test and its values, got {' '.join(tokens)!r}")
    return Term(*tokens)
