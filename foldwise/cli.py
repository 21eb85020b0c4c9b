"""The command line: run any analysis on an input folder and write its tables to an output folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from foldwise.plans import (
    data_quality,
    democracy_knn,
    democracy_logistic,
    distances,
    happiness_linear,
    happiness_tuning,
    ingest,
    run_all,
    screening,
    splitting,
    wage_features,
    wage_models,
    wage_tables,
)
from foldwise.sources.store import Store
from foldwise.streaming import deliveries, wage_feed

_ANALYSIS_MODULES = (
    run_all,
    ingest,
    data_quality,
    screening,
    splitting,
    happiness_linear,
    happiness_tuning,
    wage_tables,
    wage_features,
    wage_models,
    distances,
    democracy_knn,
    democracy_logistic,
    deliveries,
    wage_feed,
)
_RANGE_ARG_SPEC = dict(type=int, nargs=3, metavar=("START", "END", "STEP"))
_OPTIONS = {
    "files_per_batch": dict(type=int, help="most input files in one micro-batch"),
    "slack": dict(
        type=float,
        help="how much farther than the true one a neighbour may be; 0 is exact",
    ),
    "ages": dict(_RANGE_ARG_SPEC, help="ages of the grid, ends included"),
    "years": dict(_RANGE_ARG_SPEC, help="years of the grid, ends included"),
}


def discover_analyses(
    modules: Sequence[ModuleType] = _ANALYSIS_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` that accept `input_dir`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "input_dir" in inspect.signature(function).parameters
    }


def _build_parser(
    available: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldwise", description=__doc__)
    subparsers = parser.add_subparsers(
        title="analyses", metavar="ANALYSIS", required=True
    )
    for name, analysis in available.items():
        docstring = inspect.getdoc(analysis)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder of the input tables",
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the results"
        )
        for option, parameter in inspect.signature(analysis).parameters.items():
            if option in _OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=parameter.default,
                    **_OPTIONS[option],
                )
        subparser.set_defaults(analysis=analysis)
    return parser


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run one analysis and show its first rows. If it takes no `output_dir`, write its output as `result`."""
    options = vars(_build_parser(available or discover_analyses()).parse_args(argv))
    analysis = options["analysis"]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"foldwise {analysis.__name__}")
    spark = builder.config("spark.ui.enabled", False).getOrCreate()
    kwargs = {
        name: options[name]
        for name in inspect.signature(analysis).parameters
        if name in options
    }
    result_df = analysis(spark, **kwargs)
    if "output_dir" not in kwargs:
        result_df = Store(spark, options["output_dir"]).write("result", result_df)
    result_df.show()
