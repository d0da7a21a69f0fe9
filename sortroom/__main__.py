"""Entry point for `python -m sortroom` and spark-submit."""

import sys

from sortroom.cli import main

if __name__ == "__main__":
    sys.exit(main())
