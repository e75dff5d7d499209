"""Command-line interface for the corpus jobs: `python -m siftwork.llm <job> --data-dir ...`."""

from siftwork.cli import main
from siftwork.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.exact_dedup,
        jobs.near_dedup,
        jobs.substring_dedup,
        jobs.decontamination,
        jobs.protect_personal_data,
        jobs.bpe_round_trip,
        jobs.token_totals,
        jobs.token_store,
        jobs.ring_sharding,
        jobs.hard_negatives,
        jobs.centroid_clusters,
    )
}

if __name__ == "__main__":
    main(offered=JOBS)
