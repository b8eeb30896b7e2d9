"""CLI entry point for the corpus operators, with one command per plan."""

from tripmart.cli import main
from tripmart.llm import plans

COMMANDS = (
    plans.quality_verdicts,
    plans.language_model_scores,
    plans.near_duplicate_groups,
    plans.repeated_lines,
    plans.benchmark_contamination,
    plans.secret_findings,
    plans.personal_data_findings,
    plans.redacted_documents,
    plans.license_findings,
    plans.source_mixture,
    plans.shard_manifest,
)

if __name__ == "__main__":
    raise SystemExit(main(jobs=COMMANDS))
