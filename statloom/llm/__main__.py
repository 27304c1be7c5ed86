"""Entry point for ``python -m statloom.llm``: runs the statloom CLI with the corpus jobs."""

from statloom.cli import main
from statloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
