"""CLI entry point: `python -m pulsegate.llm JOB --data FOLDER [--output FOLDER]`."""

import sys

from pulsegate.__main__ import main
from pulsegate.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.extract_main_text,
        queries.identify_languages,
        queries.score_quality,
        queries.score_toxicity,
        queries.deduplicate_lines,
        queries.group_near_duplicates,
        queries.group_similar_embeddings,
        queries.flag_benchmark_leaks,
        queries.pack_sequences,
        queries.encode_token_files,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
