"""CLI entry point for the corpus queries: ``python -m oddsmith.llm --help``."""

from oddsmith.cli import main
from oddsmith.llm import queries

COMMANDS = (
    queries.language_id,
    queries.quality_rules,
    queries.quality_classifier,
    queries.toxicity,
    queries.line_dedup,
    queries.near_duplicates,
    queries.sentence_pieces,
    queries.packing,
    queries.warc_round_trip,
    queries.nearest_neighbours,
)

if __name__ == "__main__":
    main(commands=COMMANDS)
