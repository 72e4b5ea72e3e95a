"""Models trained on a snapshot's historical data and evaluated on the following holdout period.

Each predictive model trains only on rows before its `cutoff`. The cutoff defaults to a few months before `as_of`,
so predictions can be compared with actuals and every run is a backtest. Pass the snapshot's last day
as the cutoff to forecast future periods. Fitted models are saved under `models/` in the lake.
"""
