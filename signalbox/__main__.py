"""Run a job with ``python -m signalbox``."""

from signalbox.cli import main

if __name__ == "__main__":
    main()
