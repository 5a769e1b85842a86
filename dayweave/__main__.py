import sys

from dayweave.cli import main

sys.exit(main())
