"""The command line: apply one text operator to a Parquet table, and write its whole output."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from firmweave.llm import chat, decontamination, jobs, packing, pii, simhash, toxicity
from firmweave.llm.html_extraction import extract_main_text
from firmweave.llm.suffix_dedup import remove_duplicate_substrings
from firmweave.session import build_session

# Each command takes the input DataFrame and the directory containing the `labels` and `benchmark` tables.
COMMANDS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "extract-text": lambda pages, _: extract_main_text(pages).drop("html"),
    "drop-toxic": lambda docs, data_dir: toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(docs, data_dir), jobs.TOXICITY_THRESHOLD
    ),
    "drop-near-duplicates": lambda docs, _: simhash.drop_near_duplicates(docs),
    "remove-repeats": lambda docs, _: remove_duplicate_substrings(docs),
    "drop-leaks": lambda docs, data_dir: decontamination.drop_contaminated(
        docs, jobs.load_benchmark_items(docs.sparkSession, data_dir)
    ),
    "mask-personal-data": lambda docs, _: pii.mask_personal_data(
        docs, jobs.train_pii_tagger(docs.sparkSession)
    ),
    "format-chats": lambda turns, _: chat.format_windows(turns),
    "pack": lambda docs, _: packing.assemble_sequences(jobs.pack_with_checksums(docs)),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m firmweave.llm", description=__doc__
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument("input", help="Parquet file or folder")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--data", default=".", help="folder with labels.parquet and benchmark.parquet"
    )
    args = parser.parse_args(argv)
    input_df = build_session().read.parquet(args.input)
    COMMANDS[args.command](input_df, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
