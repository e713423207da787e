"""Run a job: ``python -m tickmood <command> --help``."""

import sys

from tickmood.commands.cli import main

if __name__ == "__main__":
    sys.exit(main())
