"""Individual stages of the billing pipeline, for tracing how a parcel's charge was calculated.

Each job runs the pipeline's own operators up to one stage and returns that stage's output.
"""
