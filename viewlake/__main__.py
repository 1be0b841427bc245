import sys

from viewlake.cli import main

sys.exit(main())
