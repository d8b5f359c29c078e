import sys

from brickbeta.cli import main

sys.exit(main())
