"""Run one corpus operator on the documents in a data directory."""

from argparse import ArgumentParser

from moodwire.cli import make_command_adder, main
from moodwire.llm.exact_dedup import exact_duplicates
from moodwire.llm.language import document_languages
from moodwire.llm.licenses import license_report
from moodwire.llm.mixing import mixed_documents
from moodwire.llm.packing import packed_pieces
from moodwire.llm.quality import quality_verdicts
from moodwire.llm.sharding import sharded_documents
from moodwire.llm.simhash import near_duplicates
from moodwire.llm.suffix_dedup import repeated_passages
from moodwire.llm.toxicity import toxicity_scores

JOBS = (
    quality_verdicts,
    exact_duplicates,
    near_duplicates,
    repeated_passages,
    license_report,
    document_languages,
    toxicity_scores,
    mixed_documents,
    packed_pieces,
    sharded_documents,
)


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="moodwire.llm", description=__doc__)
    add_command = make_command_adder(parser)
    for job in JOBS:
        add_command(job.__name__, job)
    return parser


if __name__ == "__main__":
    main(parser=build_parser())
