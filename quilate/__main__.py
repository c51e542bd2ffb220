"""Entry point for ``python -m quilate <command>``; can also be run with ``spark-submit``."""

import sys

from quilate.cli import main

if __name__ == "__main__":
    sys.exit(main())
