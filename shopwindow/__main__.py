"""Run a shopwindow job: ``python -m shopwindow <job> --help``."""

import sys

from shopwindow.cli import main

sys.exit(main())
