"""Run a job or show one of its outputs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tallyloom.commands import COMMANDS
from tallyloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        summary = command.__doc__.splitlines()[0]
        _add_options(
            subparsers.add_parser(
                _to_kebab_case(command.__name__),
                help=summary,
                description=command.__doc__,
            ),
            command,
        )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    command(build_session(f"tallyloom {command.__name__}", spark_conf), **options).show(
        truncate=40
    )


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{_to_kebab_case(parameter.name)}"
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=parameter.annotation, required=True)
        else:
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                flag,
                type=parameter.annotation,
                default=parameter.default,
                help=help_text,
            )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.set_defaults(command=command)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
