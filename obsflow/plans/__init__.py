"""Jobs: functions of a session and the folder of input tables that compose the operators and
return a DataFrame, plus the reference SQL that restates many of them."""
