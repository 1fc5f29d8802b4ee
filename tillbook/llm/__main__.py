"""``python -m tillbook.llm <report> <data_dir>``: run a report over a corpus directory."""

import argparse
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import build_session

REPORTS = {
    report.__name__: report
    for report in (
        queries.quality_scores,
        queries.common_lines,
        queries.repeated_substrings,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.document_tokens,
        queries.source_mixture,
        queries.archive_inventory,
        queries.nearest_embeddings,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    descriptions = (
        f"  {name}\n      {report.__doc__}" for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillbook.llm",
        epilog="reports:\n" + "\n".join(descriptions),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and the other tables"
    )
    parser.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )
    options = parser.parse_args(arguments)
    result_df = REPORTS[options.report](build_session(), options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
