"""Operations for preparing text corpora that language models are trained on."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the job, so only
# the program that submits the job needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
