"""Run a corpus job with ``python -m signalbox.llm JOB``."""

from signalbox.cli import main
from signalbox.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
