import sys

from gapmart.cli import main

sys.exit(main())
