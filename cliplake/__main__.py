import sys

from cliplake.cli import main

sys.exit(main())
